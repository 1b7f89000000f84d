"""Shared cluster storage utilities built on the Hadoop FileSystem API."""

from __future__ import annotations

import hashlib
import tempfile
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from starmart.session import get_shuffle_partitions

WRITE_CHUNK_BYTES = 4 << 20


class SharedPath:
    """A file or folder on any file system the session can access (HDFS, object store, local)."""

    def __init__(self, spark: SparkSession, location: str):
        self.spark = spark
        path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(location)
        self._system = path.getFileSystem(spark._jsc.hadoopConfiguration())
        self._path = self._system.makeQualified(path)
        self.uri: str = self._path.toString()

    def __truediv__(self, child: str) -> SharedPath:
        return SharedPath(self.spark, f"{self.uri}/{child}")

    def exists(self) -> bool:
        return self._system.exists(self._path)

    def is_folder(self) -> bool:
        return self._system.getFileStatus(self._path).isDirectory()

    def is_complete(self) -> bool:
        """Return whether this folder has the ``_SUCCESS`` marker of a completed Spark write."""
        return (self / "_SUCCESS").exists()

    def names(self) -> list[str]:
        """Return the sorted names of non-hidden entries, or an empty list for a missing folder."""
        if not self.exists():
            return []
        entries = (
            status.getPath().getName() for status in self._system.listStatus(self._path)
        )
        return sorted(name for name in entries if not name.startswith(("_", ".")))

    def size(self) -> int:
        """Return the total size in bytes of this file or folder."""
        return self._system.getContentSummary(self._path).getLength()

    def version(self) -> str:
        """Return a version string built from the file's size and modification time."""
        status = self._system.getFileStatus(self._path)
        return f"{status.getLen()}-{status.getModificationTime()}"

    def move_to(self, target: SharedPath) -> None:
        """Rename this file or folder to ``target``, which must not already exist."""
        self._system.mkdirs(target._path.getParent())
        if target.exists() or not self._system.rename(self._path, target._path):
            raise FileExistsError(target.uri)

    def read_text(self) -> str:
        stream = self._system.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_folder(self) -> None:
        self._system.mkdirs(self._path)

    def create_text(self, text: str) -> None:
        self.create_file(text.encode())

    def create_file(self, content: bytes) -> None:
        """Create a file atomically by writing to a temporary path and renaming it."""
        tmp_path = SharedPath(
            self.spark, f"{self._path.getParent().toString()}/_{uuid.uuid4().hex}"
        )
        stream = self._system.create(tmp_path._path)
        try:
            for offset in range(0, len(content), WRITE_CHUNK_BYTES):
                stream.write(content[offset : offset + WRITE_CHUNK_BYTES])
        finally:
            stream.close()
        tmp_path.move_to(self)


class ScratchDir:
    """A temporary folder on shared storage for intermediate tables.

    It is deleted when its ``with`` block exits, or otherwise at application shutdown.
    """

    def __init__(self, spark: SparkSession):
        self._folder = SharedPath(spark, new_run_folder(spark, "scratch"))
        self._folder.create_folder()
        self._folder._system.deleteOnExit(self._folder._path)

    def __enter__(self) -> ScratchDir:
        return self

    def __exit__(self, *exc_info: object) -> None:
        self.close()

    def close(self) -> None:
        self._folder._system.cancelDeleteOnExit(self._folder._path)
        self._folder._system.delete(self._folder._path, True)

    def new_path(self) -> str:
        """Return a unique path in this folder."""
        return f"{self._folder.uri}/{uuid.uuid4().hex}"

    def store(self, rows: DataFrame) -> DataFrame:
        """Write rows as Parquet and read them back in this folder's session."""
        path = self.new_path()
        rows.write.parquet(path)
        return self._folder.spark.read.schema(rows.schema).parquet(path)

    def store_file(self, content: bytes) -> str:
        """Write a file under a unique name and return its URI."""
        path = self._folder / uuid.uuid4().hex
        path.create_file(content)
        return path.uri

    def store_bucketed(self, rows: DataFrame, key: str) -> DataFrame:
        """Like `store`, but bucket by ``key`` so later joins on it do not shuffle these rows."""
        spark = self._folder.spark
        table_name = f"starmart_{uuid.uuid4().hex}"
        num_buckets = get_shuffle_partitions(spark)
        writer = rows.repartition(num_buckets, key).write.bucketBy(num_buckets, key)
        writer.saveAsTable(
            table_name, "parquet", path=f"{self._folder.uri}/{table_name}"
        )
        bucketed_df = spark.table(table_name)
        # Bucketing needs a catalog entry, but a resolved DataFrame retains the bucket spec.
        spark.sql(f"DROP TABLE {table_name}")
        return bucketed_df


def shared_folder(spark: SparkSession) -> str:
    """The folder that every executor can reach, as named by ``spark.checkpoint.dir``.

    Only a single-machine session may leave the setting out; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="starmart-"))
    return sc.getCheckpointDir()


def new_run_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique folder path on shared storage for a job with no explicit output folder."""
    return f"{shared_folder(spark)}/starmart/{prefix}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to a Parquet table on shared storage and return a DataFrame that reads it.

    Unlike caching, this survives executor loss, truncates the lineage, allows column pruning
    for each consumer, and gives the planner accurate size statistics.
    """
    return ScratchDir(rows.sparkSession).store(rows)


@contextmanager
def new_folder(parent: SharedPath) -> Iterator[SharedPath]:
    """Create a uniquely named folder and delete it if the ``with`` block raises."""
    folder = parent / uuid.uuid4().hex
    folder.create_folder()
    try:
        yield folder
    except BaseException:
        folder._system.delete(folder._path, True)
        raise


def file_versions(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """Recursively list each file's path, length and modification time without opening it."""
    return spark.read.load(list(paths), "binaryFile", recursiveFileLookup=True).drop(
        "content"
    )


def fingerprint(spark: SparkSession, paths: Sequence[str], *settings: object) -> str:
    """Return a hash that changes if a file is added, removed or modified, or a setting changes."""
    versions = file_versions(spark, paths)
    summary = versions.selectExpr(
        "count(*)", "sum(CAST(xxhash64(*) AS decimal(38)))"
    ).first()
    return hashlib.sha256(repr((*summary, *settings)).encode()).hexdigest()[:24]
