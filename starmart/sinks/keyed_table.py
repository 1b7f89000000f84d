"""A merge-on-read table with one current row per key, maintained by batch upserts."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from starmart.operators.columns import Schema, as_ddl, conform_to_schema
from starmart.storage import SharedPath

_SNAPSHOT, _CHANGES = "snapshot", "changes"


class KeyedTable:
    """A table stored as a Parquet snapshot plus subsequent change batches.

    Randomly distributed keys touch every file, so in-place updates would rewrite the whole table
    for each batch. A merge therefore writes only its own rows, and compaction runs once the changes
    exceed half the snapshot size. Directories are immutable and visible only when complete, so an
    interrupted merge leaves the table unchanged. Concurrent writers are not supported.

    ``deduplicate`` reduces rows to one per key. It must be insensitive to row order and duplicates,
    which makes merges order-independent and idempotent.
    """

    def __init__(
        self,
        spark: SparkSession,
        table_dir: str,
        schema: Schema,
        deduplicate: Callable[[DataFrame], DataFrame],
    ):
        self._spark = spark
        self._folder = SharedPath(spark, table_dir)
        self._schema = schema
        self._resolve = deduplicate

    def read(self) -> DataFrame:
        """Return the current row for each key."""
        paths = [(self._folder / name).uri for name in self._live()]
        df = self._spark.read.schema(as_ddl(self._schema)).parquet(*paths)
        return (
            df
            if len(paths) <= 1
            else conform_to_schema(self._resolve(df), self._schema)
        )

    def merge(self, df: DataFrame) -> None:
        """Upsert a batch, inserting new keys and updating existing ones."""
        self._add(self._resolve(df), _CHANGES if self._live() else _SNAPSHOT)
        snapshot_size, *change_sizes = (
            (self._folder / name).size() for name in self._live()
        )
        if 2 * sum(change_sizes) > snapshot_size:
            self.compact()

    def compact(self) -> None:
        """Compact all merged batches into a new snapshot that can be read without a shuffle."""
        if len(self._live()) > 1:
            self._add(self.read(), _SNAPSHOT)

    def superseded(self) -> list[str]:
        """List directories that new readers no longer need and a retention policy can expire."""
        active = self._live()
        return [
            (self._folder / name).uri
            for name in self._folder.names()
            if active and name < active[0]
        ]

    def _add(self, df: DataFrame, kind: str) -> None:
        versions = [int(name.partition("-")[0]) for name in self._folder.names()]
        target = self._folder / f"{max(versions, default=0) + 1:09d}-{kind}"
        conform_to_schema(df, self._schema).write.parquet(target.uri)

    def _live(self) -> list[str]:
        """List the directory names of the latest complete snapshot and later complete batches."""
        active = []
        for name in reversed(self._folder.names()):
            if (self._folder / name).is_complete():
                active.append(name)
                if name.endswith(_SNAPSHOT):
                    break
        return active[::-1]
