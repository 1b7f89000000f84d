"""Encode texts as token ids using a ``tokenizers`` file.

Byte-level BPE never merges across pre-token boundaries, so texts are split at guaranteed boundaries
and each distinct fragment is tokenized only once. The ids are identical to those from encoding the
full text. Other tokenizer types receive the full text without splitting.
"""

from __future__ import annotations

import json
import os
import re
import string
from array import array

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from starmart.llm.words import Ragged, utf8_bytes

DEFAULT_TOKENIZER = "byte_bpe_50k.json"

# The fragment cache is cleared once it exceeds this size.
MAX_CACHE_BYTES = 64 << 20
BYTES_PER_ENTRY = 130

_OTHER, _ALPHANUMERIC, _PUNCTUATION, _SPACE, _BREAK = range(5)

# Matches a single pre-token of Latin or Cyrillic letters, which can skip pre-tokenization.
_PLAIN_WORD = re.compile(r" ?[A-Za-zÀ-ÖØ-öø-ɿЀ-ѿ]+")
# Byte-level vocabularies map non-printable bytes to code points starting at 256.
_BYTE_SYMBOLS = {
    byte: 256 + rank for rank, byte in enumerate([*range(33), *range(127, 161), 173])
}


def default_tokenizer_file() -> str:
    """Return the path of the default byte-level tokenizer under ``TOKENIZER_DIR``."""
    return os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)


class Encoder:
    """Batch text encoder. Special token strings in the input are encoded as ordinary text."""

    def __init__(self, tokenizer_json: str):
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.encode_special_tokens = True
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._model = self._tokenizer.model
        self._may_cut = _has_byte_level_boundaries(self._tokenizer)
        self._known: dict[str, bytes] = {}
        self._known_bytes = 0

    def encode(self, texts: pa.Array) -> Ragged:
        """Return each text's uint32 token ids, without special tokens. Null is treated as empty."""
        raw = utf8_bytes(texts)
        is_boundary = np.zeros(len(raw.values) + 1, bool)
        if self._may_cut:
            is_boundary[1:-1] = _guaranteed_boundaries(raw.values)
        is_boundary[raw.offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        buffers = [None, pa.py_buffer(boundaries), pa.py_buffer(raw.values)]
        fragments = pa.Array.from_buffers(
            pa.large_string(), len(boundaries) - 1, buffers
        )

        dict_encoded = fragments.dictionary_encode()
        ids = utf8_bytes(
            self._packed_ids(dict_encoded.dictionary).take(dict_encoded.indices)
        )
        offsets = ids.offsets[np.searchsorted(boundaries, raw.offsets)]
        return Ragged(ids.values.view(np.uint32), offsets // 4)

    def _packed_ids(self, unique_fragments: pa.Array) -> pa.Array:
        if self._known_bytes > MAX_CACHE_BYTES:
            self._known, self._known_bytes = {}, 0
        get_cached = self._known.get
        fragments = unique_fragments.to_numpy(zero_copy_only=False)
        return pa.array(
            [get_cached(text) or self._learn(text) for text in fragments], pa.binary()
        )

    def _learn(self, fragment: str) -> bytes:
        if self._may_cut and _PLAIN_WORD.fullmatch(fragment):
            symbols = fragment.encode().decode("latin-1").translate(_BYTE_SYMBOLS)
            ids = [token.id for token in self._model.tokenize(symbols)]
        else:
            ids = self._tokenizer.encode(fragment, add_special_tokens=False).ids
        packed = self._known[fragment] = array("I", ids).tobytes()
        self._known_bytes += len(fragment) + len(packed) + BYTES_PER_ENTRY
        return packed


def _has_byte_level_boundaries(tokenizer: Tokenizer) -> bool:
    if tokenizer.normalizer or not tokenizer.pre_tokenizer:
        return False
    config = json.loads(tokenizer.pre_tokenizer.__getstate__())
    expected = {"type": "ByteLevel", "add_prefix_space": False, "use_regex": True}
    added_tokens = tokenizer.get_added_tokens_decoder().values()
    return expected.items() <= config.items() and all(
        token.special for token in added_tokens
    )


def _guaranteed_boundaries(data: np.ndarray) -> np.ndarray:
    """Return a mask of the guaranteed pre-token boundaries between adjacent bytes."""
    class_table = np.full(256, _OTHER, np.uint8)
    class_table[list((string.ascii_letters + string.digits).encode())] = _ALPHANUMERIC
    class_table[list(string.punctuation.encode())] = _PUNCTUATION
    class_table[list(b"\t\n\r")] = _BREAK
    class_table[ord(" ")] = _SPACE
    classes = np.frombuffer(bytearray(data).translate(class_table.tobytes()), np.uint8)
    # UTF-8 lead bytes of two-byte Latin and Cyrillic letters. The multiplication and division
    # signs share a lead byte with them and must be excluded.
    leads = np.flatnonzero((data >= 0xC3) & (data <= 0xC9) | (data | 1 == 0xD1))
    letters = leads[(data[leads] != 0xC3) | (data[leads + 1] | 0x20 != 0xB7)]
    classes[letters] = classes[letters + 1] = _ALPHANUMERIC

    visible = np.pad((classes == _ALPHANUMERIC) | (classes == _PUNCTUATION), 1)
    prev2 = visible[:-3]
    prev1 = visible[1:-2]
    next1 = visible[2:-1]
    next2 = visible[3:]
    return (
        (prev1 & (classes[1:] >= _SPACE))
        | ((classes[1:] == _SPACE) & next2)
        | (prev2 & (classes[:-1] == _BREAK) & next1)
        | ((classes[:-1] == _ALPHANUMERIC) & (classes[1:] == _PUNCTUATION))
    )
