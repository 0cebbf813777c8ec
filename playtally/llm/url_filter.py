"""Allow or block URLs using rules stored in a sorted, memory-mapped array of digests.

Spark sorts the rules by their 64-bit xxhash and writes them as Arrow files. Each executor fetches
the files once and memory-maps them, so its workers share one copy in the page cache regardless of
the number of rules. Each URL is expanded into a few candidate rule strings. Their digests are
looked up in batches by binary search, and every hit is verified against the stored string. The URLs
are never shuffled.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkFiles
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    bool_or,
    call_function,
    col,
    concat,
    ifnull,
    left,
    length,
    lit,
    pmod,
    regexp_extract,
    shiftright,
    size,
    split,
    transform,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType, IntegerType

from playtally.functions.binding import bind_once
from playtally.functions.constants import constant_array
from playtally.llm.batches import run_start_mask
from playtally.llm.files import publishing
from playtally.llm.frames import (
    ascii_lower,
    save,
    unique_column_name,
    with_struct_fields,
)
from playtally.storage.scratch import new_workspace_path

ALLOW, BLOCK = "allow", "block"

_URL_PATTERN = "://([^/?#]*)([^?#]*)"


def url_host(url: Column) -> Column:
    """Extract the lowercase host, from the first ``://`` to ``/``, ``?`` or ``#``; empty if none."""
    return ascii_lower(regexp_extract(ifnull(url, lit("")), _URL_PATTERN, 1))


def url_path(url: Column) -> Column:
    """Extract the path, from the end of the host up to ``?`` or ``#``."""
    return regexp_extract(ifnull(url, lit("")), _URL_PATTERN, 2)


@dataclass(frozen=True)
class RuleIndex:
    """Sharded rule files and their distinct rule shapes, as (host label count, path length)."""

    files: dict[int, str]
    shards: int
    shapes: tuple[tuple[int, int], ...]
    digest_bits: int

    def best_rules(
        self, candidates: pa.ListArray, digests: pa.ListArray
    ) -> pa.StructArray:
        """Return the longest matching rule and its verdict for each list of candidates."""
        strings = candidates.flatten()
        is_rule = np.zeros(len(strings), bool)
        is_blocked = np.zeros(len(strings), bool)
        for matched, verdicts in self._probe(strings, digests.flatten().to_numpy()):
            is_rule[matched] = True
            is_blocked[matched] = pc.equal(verdicts, BLOCK).to_numpy(
                zero_copy_only=False
            )

        # Shapes are sorted by host label count, so on a tie the later rule has the longer host.
        hits = np.flatnonzero(is_rule)
        rows = pc.list_parent_indices(candidates).to_numpy()[hits]
        order = np.lexsort(
            (-hits, -pc.utf8_length(strings.take(hits)).to_numpy(), rows)
        )
        best_hits = order[run_start_mask(rows[order])]
        best_by_row = np.full(len(candidates), -1)
        best_by_row[rows[best_hits]] = hits[best_hits]
        indices = pa.array(best_by_row, mask=best_by_row < 0)
        verdicts = pc.if_else(pa.array(is_blocked).take(indices), BLOCK, ALLOW)
        return pa.StructArray.from_arrays(
            [strings.take(indices), verdicts], ["rule", "verdict"]
        )

    def _probe(
        self, strings: pa.Array, digests: np.ndarray
    ) -> Iterator[tuple[np.ndarray, pa.Array]]:
        """Yield the indices of the strings that match a rule, along with their verdicts."""
        shard_ids = digests % self.shards
        for shard_id, filename in self.files.items():
            shard = pa.ipc.open_file(pa.memory_map(SparkFiles.get(filename))).get_batch(
                0
            )
            stored = shard["digest"].to_numpy()
            pending = np.flatnonzero(shard_ids == shard_id)
            slots = np.searchsorted(stored, digests[pending])
            while len(pending):
                hit = (slots < len(stored)) & (
                    stored.take(slots, mode="clip") == digests[pending]
                )
                pending, slots = pending[hit], slots[hit]
                is_match = pc.equal(shard["rule"].take(slots), strings.take(pending))
                is_match = is_match.to_numpy(zero_copy_only=False)
                yield pending[is_match], shard["verdict"].take(slots[is_match])
                pending = pending[~is_match]
                slots = slots[~is_match] + 1


def build_index(
    rules: DataFrame, rules_per_shard: int = 2_000_000, digest_bits: int = 64
) -> RuleIndex:
    """Build an index of (``host``, ``path``, ``verdict``) rules in the shared folder.

    A path must be empty or start with ``/``. A null or empty path matches every URL on the host.
    Rules with an invalid path, no host, or a verdict other than allow or block are ignored.
    Conflicting verdicts resolve to block. Shorter digests cause more collisions but do not change
    the results.
    """
    spark = rules.sparkSession
    entries = save(_deduplicate_rules(rules), "url-rules")
    shape_counts = entries.groupBy("labels", "path_length").count().collect()
    num_shards = max(
        math.ceil(sum(row["count"] for row in shape_counts) / rules_per_shard), 1
    )
    folder = new_workspace_path(spark, "url-index")
    prefix = folder.rpartition("/")[2]

    def write_shard(key: tuple[pa.Scalar, ...], shard: pa.Table) -> pa.Table:
        filename = f"{prefix}-{key[0].as_py()}.arrow"
        ordered = (
            shard.select(["digest", "rule", "verdict"])
            .sort_by("digest")
            .combine_chunks()
        )
        with publishing(folder, filename) as file, pa.ipc.new_file(
            file, ordered.schema
        ) as writer:
            writer.write_table(ordered)
        return pa.table({"shard": [key[0].as_py()], "name": [filename]})

    hashed = entries.withColumn("digest", _hash_rule(col("rule"), digest_bits))
    sharded = hashed.withColumn("shard", pmod("digest", lit(num_shards))).groupBy(
        "shard"
    )
    files = dict(sharded.applyInArrow(write_shard, "shard long, name string").collect())
    for filename in files.values():
        spark.sparkContext.addFile(f"{folder}/{filename}")
    shapes = tuple(sorted((row.labels, row.path_length) for row in shape_counts))
    return RuleIndex(files, num_shards, shapes, digest_bits)


def apply_url_rules(df: DataFrame, index: RuleIndex, default: str = ALLOW) -> DataFrame:
    """Add the ``host``, ``path``, best matching ``rule`` and ``verdict`` for each ``url``.

    A rule matches its host and all subdomains if its path is a prefix of the URL's path. The
    longest rule takes precedence, with ties going to the longer host. If no rule matches, ``rule``
    is null and the verdict is ``default``. This includes null URLs and URLs without ``://``, whose
    host and path are empty. Rows are evaluated independently, so duplicates are preserved. There is
    no limit on URL length.
    """

    @arrow_udf("rule string, verdict string")
    def find_best_rule(candidates: pa.Array, digests: pa.Array) -> pa.Array:
        return index.best_rules(candidates, digests)

    temp_col = unique_column_name(df, "candidates")
    parsed = df.withColumns(
        {"host": url_host(col("url")), "path": url_path(col("url"))}
    )
    with_candidates = parsed.withColumn(temp_col, _candidate_rules(index.shapes))
    digests = transform(temp_col, lambda rule: _hash_rule(rule, index.digest_bits))
    result = with_struct_fields(
        with_candidates, find_best_rule(temp_col, digests)
    ).drop(temp_col)
    return result.withColumn("verdict", ifnull("verdict", lit(default)))


def _candidate_rules(shapes: Iterable[tuple[int, int]]) -> Column:
    """Build one candidate rule per shape within the URL's host label count and path length."""
    label_count = size(split("host", r"\."))
    all_shapes = constant_array(shapes, ArrayType(IntegerType()))

    def filter_shapes(limits: Column) -> Column:
        return F.filter(
            all_shapes, lambda shape: (shape[0] <= limits[0]) & (shape[1] <= limits[1])
        )

    def build_rule(shape: Column) -> Column:
        host = call_function("substring_index", col("host"), lit("."), -shape[0])
        return concat(host, left("path", shape[1]))

    return transform(
        bind_once(array(label_count, length("path")), filter_shapes), build_rule
    )


def _hash_rule(rule: Column, bits: int) -> Column:
    return shiftright(xxhash64(rule), 64 - bits)


def _deduplicate_rules(rules: DataFrame) -> DataFrame:
    host = ascii_lower(col("host"))
    path = ifnull("path", lit(""))
    is_well_formed = host.rlike("^[^/]+$") & ((path == "") | path.startswith("/"))
    valid_rules = rules.filter(is_well_formed & col("verdict").isin(ALLOW, BLOCK))
    normalized = valid_rules.select(
        concat(host, path).alias("rule"),
        size(split(host, r"\.")).alias("labels"),
        length(path).alias("path_length"),
        "verdict",
    )
    verdict = when(bool_or(col("verdict") == BLOCK), BLOCK).otherwise(ALLOW)
    return normalized.groupBy("rule", "labels", "path_length").agg(
        verdict.alias("verdict")
    )
