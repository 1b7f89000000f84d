"""Export sorted tables as HTML pages, one page per partition."""

from __future__ import annotations

import html
from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    get,
    lit,
    nullif,
    regexp_extract_all,
    replace,
)

from starmart.sources.split_files import with_row_ordinal
from starmart.storage import SharedPath

# Escape markup characters, plus whitespace that would break the one-row-per-line file format.
ENTITIES = {
    "&": "&amp;",
    "<": "&lt;",
    ">": "&gt;",
    '"': "&quot;",
    "\t": "&#9;",
    "\n": "&#10;",
    "\r": "&#13;",
}

_ROW_START = "<tr><td>"
_CELL_BORDER = "</td><td>"
_ROW_END = "</td></tr>"
_PAGE_START = (
    "<!DOCTYPE html><html><head><meta charset='utf-8'/><title>{title}</title></head>"
    "<body><table><thead><tr>{headers}</tr></thead><tbody>"
)
_PAGE_END = "</tbody></table></body></html>"


def export_html(
    df: DataFrame,
    path: str,
    order_by: Sequence[Column | str],
    title: str,
    columns: Sequence[str] | None = None,
) -> None:
    """Overwrite ``path`` with HTML pages whose rows, in file name order, follow ``order_by``.

    Each page contains one table of ``columns`` with a header row. Nulls render as empty cells.
    """
    columns = columns or df.columns
    headers = "".join(f"<th>{html.escape(name)}</th>" for name in columns)
    page_start = _PAGE_START.format(title=html.escape(title), headers=headers)

    def render_page(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield pa.record_batch({"line": [page_start]})
        yield from (pa.record_batch({"line": batch["line"]}) for batch in batches)
        yield pa.record_batch({"line": [_PAGE_END]})

    cells = concat_ws(_CELL_BORDER, *map(_escape, columns))
    line = concat(lit(_ROW_START), cells, lit(_ROW_END))
    lines = df.orderBy(*order_by).select(line.alias("line"))
    _write_lines(lines.mapInArrow(render_page, "line string"), path)
    if not SharedPath(df.sparkSession, path).size():
        # Empty input has no partitions to render, so write a header-only page.
        single_row_df = df.sparkSession.range(1, numPartitions=1)
        _write_lines(single_row_df.select(lit(page_start + _PAGE_END)), path)


def read_exported_html(
    spark: SparkSession, path: str, columns: Sequence[str]
) -> DataFrame:
    """Read the rows written by `export_html`, adding a 1-based ``position`` across all pages."""
    lines = spark.read.text(path).filter(col("value").startswith(_ROW_START))
    cells = regexp_extract_all("value", lit("<td>([^<]*)</td>"), 1)
    return with_row_ordinal(lines, [cells.alias("cells")], across_files=True).select(
        (col("row_no") + 1).alias("position"),
        *(
            _unescape(get("cells", index)).alias(name)
            for index, name in enumerate(columns)
        ),
    )


def _write_lines(lines: DataFrame, path: str) -> None:
    # Unlike the text writer, the CSV writer supports an .html extension. No line needs quoting.
    lines.write.mode("overwrite").options(extension="html", sep="\t").csv(path)


def _escape(name: str) -> Column:
    text = coalesce(col(name).cast("string"), lit(""))
    for character, entity in ENTITIES.items():
        text = replace(text, lit(character), lit(entity))
    return text


def _unescape(cell: Column) -> Column:
    text = nullif(cell, lit(""))
    for character, entity in reversed(ENTITIES.items()):
        text = replace(text, lit(entity), lit(character))
    return text
