"""The sales fact table partitioned by month, so a batch rewrites only the affected partitions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit

from starmart.functions.calendar import month_start
from starmart.operators.columns import as_ddl
from starmart.operators.joins import lookup_join
from starmart.sinks.files import rebalance_by
from starmart.storage import ScratchDir, SharedPath
from starmart.warehouse.fact import ORDER_ROW
from starmart.warehouse.tables import SALE_FACT

MONTH = "month_start"
_SCHEMA = {**SALE_FACT.schema, ORDER_ROW: "bigint", MONTH: "date"}


class MonthlyFactTable:
    """A versioned fact table that reads each month from the latest complete refresh containing it.

    Each sale records its source order row, so a batch may contain only new orders or repeat
    earlier ones: existing sales are replaced only when their source row is delivered again.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self._folder = SharedPath(spark, folder)

    def exists(self) -> bool:
        return bool(self._complete_refreshes())

    def read(self) -> DataFrame:
        """Read all stored sales, with their month and the ``refresh`` that wrote them."""
        partition_paths = {
            month: f"{refresh.uri}/{month}"
            for refresh in self._complete_refreshes()
            for month in refresh.names()
        }
        reader = self._spark.read.schema(as_ddl({**_SCHEMA, "refresh": "int"}))
        if partition_paths:
            reader = reader.option("basePath", self._folder.uri)
        return reader.parquet(*partition_paths.values())

    def merge(self, sales: DataFrame) -> None:
        """Upsert sales by order id and `ORDER_ROW`, rewriting only the partitions that change."""
        with ScratchDir(self._spark) as scratch:
            updates = scratch.store(
                sales.withColumn(MONTH, month_start("date_id")).select(*_SCHEMA)
            )
            existing = _filter_to_months(self.read().select(*_SCHEMA), updates)
            changed_months = scratch.store(
                updates.exceptAll(existing).select(MONTH).distinct()
            )
            merge_keys = ["order_id", ORDER_ROW]
            unmatched = lookup_join(
                existing,
                updates.select(*merge_keys).distinct(),
                merge_keys,
                "left_anti",
            )
            merged = _filter_to_months(unmatched.unionByName(updates), changed_months)
            target = self._folder / f"refresh={len(self._folder.names()) + 1:09d}"
            rebalance_by(merged, MONTH).write.partitionBy(MONTH).parquet(target.uri)

    def _complete_refreshes(self) -> list[SharedPath]:
        refreshes = (self._folder / name for name in self._folder.names())
        return [refresh for refresh in refreshes if refresh.is_complete()]


def _filter_to_months(df: DataFrame, reference_df: DataFrame) -> DataFrame:
    """Filter to the months in ``reference_df``, using literals to enable partition pruning."""
    # Safe to collect: years have four digits, so there are fewer than 120,000 months.
    month_key = coalesce(col(MONTH).cast("string"), lit(""))
    return df.filter(
        month_key.isin(
            [row[0] for row in reference_df.select(month_key).distinct().collect()]
        )
    )
