"""Tests for word tokenization and hashing against a pure Python reference."""

import re
import string

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from starmart.llm import words

TEXTS = st.lists(
    st.none() | st.text("aB .\t\n\x00é漢", max_size=60), min_size=1, max_size=8
)
LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def decode_words(tokens):
    spans = zip(tokens.starts, tokens.starts + tokens.lengths)
    return [tokens.data[start:end].tobytes().decode() for start, end in spans]


@given(TEXTS)
@settings(deadline=None, database=None)
def test_tokens_and_hashes_match_python_reference(texts):
    expected = [
        re.findall(r"[^ \t-\r]+", (text or "").translate(LOWER)) for text in texts
    ]
    tokens = words.split_on_space(pa.array(["skipped", *texts], pa.string())[1:])
    decoded = decode_words(tokens)
    hashes = tokens.hashes()
    assert decoded == [word for text in expected for word in text]
    assert hashes.sizes.tolist() == [len(text) for text in expected]
    assert (
        len(set(zip(decoded, hashes.values)))
        == len(set(decoded))
        == len(set(hashes.values))
    )
    assert hashes.as_sets().sizes.tolist() == [len(set(text)) for text in expected]


def test_splits_on_ascii_and_multibyte_punctuation():
    tokens = words.split_on_punctuation(pa.array(["«ÉTÉ»—it's “so”…"]))
    assert decode_words(tokens) == ["été", "it", "s", "so"]


def test_slices_cover_every_text_once():
    texts = pa.array(["x" * 50, None, "y" * 500, "", "z" * 60, "z" * 60])
    slices = list(words.text_slices(texts, max_bytes=100))
    assert len(slices) > 1 and [
        i for text_slice in slices for i in range(6)[text_slice]
    ] == list(range(6))
