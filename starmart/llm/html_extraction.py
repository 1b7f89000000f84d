"""Main-text extraction using a recurrent network that classifies each page's leaf blocks.

Crawl data is unlabelled, so the model is trained on synthetic layouts filled with text from a
bounded sample of the pages. Extraction then runs in a single pass over all pages, with no shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, length, octet_length, when

from starmart.llm.block_lstm import BlockLabeller, PageBatch
from starmart.llm.html_blocks import extract_leaf_blocks
from starmart.llm.page_layouts import SyntheticPageGenerator
from starmart.llm.tables import hash_sample
from starmart.llm.words import text_slices

SAMPLE_PAGES = 300
MAX_SAMPLE_PAGE_BYTES = 200_000


def extract_main_text(
    pages: DataFrame, labeller: BlockLabeller | None = None
) -> DataFrame:
    """Extract each page's main text, removing boilerplate such as menus, ads and comments.

    Character references are decoded, whitespace within a block (including ``<br>``) is collapsed
    to one space, and blocks are joined in document order with a blank line between them. Malformed
    HTML is parsed on a best-effort basis.

    Args:
        pages: ``page_id``, ``url`` and ``html``; other columns are ignored.
        labeller: A fitted model. Defaults to one trained on ``pages`` with `fit_labeller`.

    Returns:
        One row per input row, including duplicates: ``page_id``, ``url``, ``text`` and ``n_chars``
        (its length in code points). The text is empty if the HTML is null or has no main text.
        Blocks with a main-text probability of at least 0.5 are kept. Null ids and URLs stay null.
    """
    labeller = labeller or fit_labeller(pages)

    def extract_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in text_slices(batch["text"]):
                texts = predict_main_texts(
                    batch["text"][row_slice].to_pylist(), labeller
                )
                yield batch[row_slice].set_column(
                    2, "text", pa.array(texts, batch["text"].type)
                )

    raw = pages.select("page_id", "url", col("html").cast("string").alias("text"))
    return raw.mapInArrow(extract_batches, raw.schema).withColumn(
        "n_chars", length("text").cast("long")
    )


def fit_labeller(
    pages: DataFrame,
    sample_size: int = SAMPLE_PAGES,
    layouts: int = 2_000,
    steps: int = 500,
) -> BlockLabeller:
    """Train the model on ``layouts`` synthetic pages filled with text from the crawl.

    The text comes from a hash-based sample of ``sample_size`` pages. Sampled pages larger than
    `MAX_SAMPLE_PAGE_BYTES` are skipped.
    """
    html = col("html").cast("string")
    eligible_html = when(octet_length(html) <= MAX_SAMPLE_PAGE_BYTES, html).alias(
        "html"
    )
    sample = hash_sample(
        pages.select("page_id", "url", eligible_html), sample_size, "page_id", "url"
    )
    blocks = [
        block for page in sample.collect() for block in extract_leaf_blocks(page.html)
    ]
    generator = SyntheticPageGenerator(
        [block.text for block in blocks if block.link_share < 0.5], seed=0
    )
    labelled_pages = (generator.labelled_page() for _ in range(layouts))
    examples, labels = zip(*(page for page in labelled_pages if page[0]))
    return BlockLabeller().fit(PageBatch.of(examples), np.concatenate(labels), steps)


def predict_main_texts(
    htmls: Sequence[str | None], labeller: BlockLabeller
) -> list[str]:
    """Return the main text of each page, running inference on all pages as one batch."""
    pages = [extract_leaf_blocks(html) for html in htmls]
    non_empty = [page for page in pages if page]
    is_main = iter(
        (labeller.probabilities(PageBatch.of(non_empty)) >= 0.5).tolist()
        if non_empty
        else ()
    )
    return [
        "\n\n".join([block.text for block in page if next(is_main)]) for page in pages
    ]
