"""Incremental join of the product and price streams into order line items.

The join is one-to-one on file position, so a matched row is never needed again. The only state
is therefore a table of unmatched rows, whereas a stream-stream join would retain every row.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col
from pyspark.sql.streaming import DataStreamWriter

from starmart.cleaning.operations import LINE_ITEMS, LINE_VALUE_SCHEMA, join_line_items
from starmart.operators.columns import add_label_columns, union_shards
from starmart.operators.joins import equi_join, zip_join
from starmart.session import run_concurrently
from starmart.sinks.files import write_parquet
from starmart.sources.exports import EXPORT_SCHEMAS
from starmart.storage import ScratchDir, new_run_folder
from starmart.streaming.running import (
    run_until_caught_up,
    read_appended,
    checkpointed_writer,
    stream_export,
    write_batch,
)

LINE_SCHEMA = {"file_no": "bigint", **LINE_VALUE_SCHEMA}
_PARTIAL_LINE_SCHEMA = {
    "export": "string",
    **{
        name: dtype
        for export in LINE_ITEMS.inputs
        for name, dtype in EXPORT_SCHEMAS[export].items()
    },
}


def line_items_writer(
    products: DataFrame, prices: DataFrame, output_dir: str
) -> DataStreamWriter:
    """Append clean line items, deduplicated per file, to ``<output_dir>/line_items``."""
    sources = zip(LINE_ITEMS.inputs, (products, prices), strict=True)
    partial_lines = union_shards(
        add_label_columns(df, export=export) for export, df in sources
    )
    join_batch = partial(_pair_batch, products.sparkSession, output_dir)
    return checkpointed_writer(partial_lines, output_dir, "line_items").foreachBatch(
        join_batch
    )


def stream_line_items(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Join and clean incoming product and price rows, buffering unmatched rows indefinitely."""
    run_dir = output_dir or new_run_folder(spark, "stream")
    products, prices = run_concurrently(
        spark,
        [
            partial(stream_export, spark, data_dir, name, run_dir)
            for name in LINE_ITEMS.inputs
        ],
    )
    run_until_caught_up(
        spark,
        line_items_writer(products, prices, run_dir),
        data_dir,
        *LINE_ITEMS.inputs,
    )
    return read_appended(spark, run_dir, "line_items", LINE_SCHEMA)


def pending_table_name(batch_id: int) -> str:
    """Return the name of the table holding the rows left unmatched after a batch.

    Only the latest batch can be replayed, so alternating between two tables is sufficient.
    """
    return f"waiting_halves/{'odd' if batch_id % 2 else 'even'}"


def _pair_batch(
    spark: SparkSession, output_dir: str, batch_df: DataFrame, batch_id: int
) -> None:
    with ScratchDir(spark) as scratch:
        incoming = scratch.store(batch_df)
        pending = read_appended(
            spark, output_dir, pending_table_name(batch_id - 1), _PARTIAL_LINE_SCHEMA
        )
        combined = incoming.unionByName(pending)
        sides = [
            combined.filter(col("export") == export) for export in LINE_ITEMS.inputs
        ]
        unmatched = union_shards(
            zip_join(*pair, "left_anti") for pair in (sides, sides[::-1])
        )
        join_inputs = (
            side.select(*EXPORT_SCHEMAS[e]) for side, e in zip(sides, LINE_ITEMS.inputs)
        )
        lines = join_line_items(*join_inputs).drop("row_no").distinct()

        # Deduplication is per file, so the scan can skip lines outside this batch's file range.
        min_file_no, max_file_no = incoming.agg(
            F.min("file_no"), F.max("file_no")
        ).first()
        in_file_range = col("file_no").between(min_file_no, max_file_no)
        stored = read_appended(
            spark, output_dir, "line_items", {**LINE_SCHEMA, "batch_id": "bigint"}
        )
        existing_lines = stored.filter(in_file_range & (col("batch_id") < batch_id))
        new_lines = equi_join(
            lines,
            existing_lines,
            ["file_no"],
            "left_anti",
            null_safe=list(LINE_VALUE_SCHEMA),
        )
        run_concurrently(
            spark,
            [
                partial(write_batch, new_lines, output_dir, "line_items", batch_id),
                partial(
                    write_parquet,
                    unmatched,
                    f"{output_dir}/{pending_table_name(batch_id)}",
                ),
            ],
        )
