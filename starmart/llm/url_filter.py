"""URL filtering with allow and block rules stored as a sorted array of 64-bit digests.

Each URL is expanded into a few candidate rule keys. Their xxHash digests are looked up in batches
by binary search, and each hit is verified against the stored key to rule out hash collisions.

Spark distributes the array to each executor as a single file. Workers memory-map it to share one
copy, and pages are not shuffled. Larger rule sets are partitioned by digest instead.
"""

from __future__ import annotations

import string
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkFiles
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    collect_set,
    concat,
    explode,
    flatten,
    instr,
    lit,
    max_by,
    octet_length,
    pmod,
    raise_error,
    regexp_extract,
    replace,
    size,
    sort_array,
    split,
    struct,
    transform,
    translate,
    when,
    xxhash64,
)

from starmart.llm.tables import null_to_empty
from starmart.llm.words import Ragged, concat_ranges
from starmart.operators.joins import lookup_join
from starmart.storage import ScratchDir, materialize

VERDICTS = ("allow", "block")
MAX_ARRAY_BYTES = 128 << 20
ENTRY_OVERHEAD_BYTES = 24

HOST_AND_PATH = r"://([^/?#]*+)([^?#]*+)"
# Separates host and path in a rule key; it cannot occur in either URL component.
SEPARATOR = "?"


class DigestArray:
    """Rule lookup table with ``digest``, ``key`` and ``verdict`` columns, sorted by digest."""

    def __init__(self, rules: pa.Table):
        self.rules = rules
        self._digests = rules["digest"].to_numpy()

    @staticmethod
    def map_file(path: str) -> DigestArray:
        """Memory-map a file containing `to_bytes` output for zero-copy access."""
        return DigestArray(pa.ipc.open_file(pa.memory_map(path)).read_all())

    def to_bytes(self) -> bytes:
        sink = pa.BufferOutputStream()
        with pa.ipc.new_file(sink, self.rules.schema) as writer:
            writer.write_table(self.rules.combine_chunks())
        return sink.getvalue().to_pybytes()

    def find(
        self, digests: np.ndarray, keys: pa.Array
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the key and rule indices of exact matches, checking every digest collision."""
        starts = self._digests.searchsorted(digests)
        counts = self._digests.searchsorted(digests, side="right") - starts
        key_idx = np.repeat(np.arange(len(digests)), counts)
        rule_idx = concat_ranges(starts, counts)
        is_match = np.asarray(
            pc.equal(self.rules["key"].take(rule_idx), keys.take(key_idx)), bool
        )
        return key_idx[is_match], rule_idx[is_match]


def classify_urls(
    pages: DataFrame,
    rules: DataFrame,
    default: str = "allow",
    max_array_bytes: int = MAX_ARRAY_BYTES,
) -> DataFrame:
    """Classify each URL using the longest matching rule.

    A rule matches its host and all subdomains when its path is a prefix of the URL's path. Ties go
    to the rule with the longer host, and a rule with conflicting verdicts resolves to ``block``.

    Args:
        pages: ``page_id`` and ``url``; other columns are ignored.
        rules: ``host``, ``path`` (null matches any path) and ``verdict`` (``allow`` or ``block``;
            other values raise an error). Rules without a host are ignored.
        default: Verdict to use when no rule matches.
        max_array_bytes: Maximum size of a rule array that is sent to executors unpartitioned.

    Returns:
        One row per input row, including duplicates: ``page_id``, ``host`` (after the first ``://``,
        ASCII-lowercased), ``path``, the matching ``rule`` or null, and ``verdict``. Host and path
        are empty if the URL is null or has no ``://``.
    """
    keyed_rules = materialize(_keyed_rules(rules))
    stats = keyed_rules.agg(
        F.sum(octet_length("key") + ENTRY_OVERHEAD_BYTES).alias("bytes"),
        sort_array(collect_set("labels"), asc=False).alias("label_counts"),
        collect_set("path_length").alias("path_lengths"),
    ).first()
    host, path = (
        regexp_extract(null_to_empty("url"), HOST_AND_PATH, group) for group in (1, 2)
    )
    urls = pages.select("page_id", _lower_ascii(host).alias("host"), path.alias("path"))
    keys = _candidate_keys(stats.label_counts, stats.path_lengths)

    hashed_rules = keyed_rules.select(xxhash64("key").alias("digest"), "key", "verdict")
    num_shards = -(-(stats.bytes or 0) // max_array_bytes)
    if num_shards <= 1:
        matched = _probe_mapped(urls, hashed_rules, keys)
    else:
        matched = _probe_partitioned(urls, hashed_rules, keys, num_shards)
    rule = replace("match.key", lit(SEPARATOR)).alias("rule")
    verdict = coalesce("match.verdict", lit(default)).alias("verdict")
    return matched.select("page_id", "host", "path", rule, verdict)


def _lower_ascii(text: Column | str) -> Column:
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def _keyed_rules(rules: DataFrame) -> DataFrame:
    verdict_error = raise_error(f"a rule's verdict must be one of {VERDICTS}")
    verdict = when(col("verdict").isin(*VERDICTS), col("verdict")).otherwise(
        verdict_error
    )
    key = concat(_lower_ascii("host"), lit(SEPARATOR), null_to_empty("path")).alias(
        "key"
    )
    label_count = size(split("host", r"\.")).alias("labels")
    by_key = rules.filter("host <> ''").groupBy(
        key, label_count, F.length(null_to_empty("path")).alias("path_length")
    )
    return by_key.agg(F.max(verdict).alias("verdict"))


def _candidate_keys(label_counts: list[int], path_lengths: list[int]) -> Column:
    """Build lookup keys from host suffixes and path prefixes, using only lengths found in rules."""
    counts, lengths = (
        lit(sizes).cast("array<int>") for sizes in (label_counts, path_lengths)
    )
    valid_lens = F.filter(lengths, lambda length: length <= F.length("path"))

    def build_keys(label_count: Column) -> Column:
        suffix = call_function("substring_index", col("host"), lit("."), -label_count)
        return transform(
            valid_lens, lambda n: concat(suffix, lit(SEPARATOR), F.left("path", n))
        )

    return flatten(transform(counts, build_keys))


def _probe_mapped(urls: DataFrame, rules: DataFrame, keys: Column) -> DataFrame:
    spark = rules.sparkSession
    location = ScratchDir(spark).store_file(
        DigestArray(rules.orderBy("digest").toArrow()).to_bytes()
    )
    spark.sparkContext.addFile(location)
    filename = location.rpartition("/")[2]

    def probe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lookup = DigestArray.map_file(SparkFiles.get(filename))
        for batch in batches:
            digests = Ragged.from_arrow(batch["digests"])
            flat_keys = batch["keys"].flatten()
            key_idx, rule_idx = lookup.find(digests.values, flat_keys)
            lengths = pc.utf8_length(flat_keys.take(key_idx)).to_numpy()
            sort_order = np.argsort(-lengths, kind="stable")
            row_idx, first_idx = np.unique(
                digests.owners[key_idx[sort_order]], return_index=True
            )
            best_idx = np.full(len(batch), -1)
            best_idx[row_idx] = rule_idx[sort_order[first_idx]]
            best = lookup.rules.select(["key", "verdict"]).take(
                pa.array(best_idx, mask=best_idx < 0)
            )
            match = best.to_struct_array().combine_chunks()
            yield batch.drop_columns(["keys", "digests"]).append_column("match", match)

    digests = transform("keys", lambda key: xxhash64(key))
    schema = f"{urls.schema.toDDL()}, match struct<key string, verdict string>"
    return (
        urls.withColumn("keys", keys)
        .withColumn("digests", digests)
        .mapInArrow(probe, schema)
    )


def _probe_partitioned(
    urls: DataFrame, rules: DataFrame, keys: Column, num_shards: int
) -> DataFrame:
    """Match URLs to rules by co-partitioning the distinct candidate keys and rules on digest."""

    def match_shard(shard_keys: pa.Table, shard_rules: pa.Table) -> pa.Table:
        lookup = DigestArray(shard_rules.sort_by("digest"))
        _, rule_idx = lookup.find(shard_keys["digest"].to_numpy(), shard_keys["key"])
        return lookup.rules.select(["key", "verdict"]).take(rule_idx)

    url_keys = materialize(
        urls.select("host", "path").distinct().withColumn("key", explode(keys))
    )
    probe_keys = url_keys.select("key", xxhash64("key").alias("digest")).distinct()
    left, right = (
        df.withColumn("shard", pmod("digest", lit(num_shards))).groupBy("shard")
        for df in (probe_keys, rules)
    )
    hits = materialize(
        left.cogroup(right).applyInArrow(match_shard, "key string, verdict string")
    )
    precedence = struct(F.length("key"), instr("key", SEPARATOR))
    hits_by_url = lookup_join(url_keys, hits, ["key"], "inner").groupBy("host", "path")
    best_matches = hits_by_url.agg(
        max_by(struct("key", "verdict"), precedence).alias("match")
    )
    return lookup_join(urls, materialize(best_matches), ["host", "path"], "left")
