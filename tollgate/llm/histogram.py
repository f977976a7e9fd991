"""Sort a corpus into shards of nearly equal bytes by a histogram sort.

Each row gets a 64-bit sort key.  Splitters between shards are found by
counting, over all partitions, the exact bytes below candidate boundaries and
probing again between the two nearest ones until every splitter is close
enough to its target.  Only then are rows exchanged, once.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tollgate.llm.tables import read, saved

_GROUP_BITS = 24
_LOW, _HIGH = -(1 << 63), (1 << 63) - 1


@dataclass
class Splitters:
    """Where to cut the keys: part p holds the keys in [bounds[p-1], bounds[p])."""

    bounds: np.ndarray  # int64, ascending, one fewer than parts
    rows: np.ndarray  # int64, rows of each part


def _below(keys: DataFrame, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Bytes and rows between consecutive bounds, counted over all partitions."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        size, rows = np.zeros(len(bounds) + 1, np.int64), np.zeros(len(bounds) + 1, np.int64)
        for batch in batches:
            part = np.searchsorted(bounds, batch.column("key").to_numpy(), "right")
            np.add.at(size, part, batch.column("size").to_numpy())
            rows += np.bincount(part, minlength=len(rows))
        at = np.flatnonzero(rows)
        yield pa.record_batch({"part": at, "size": size[at], "rows": rows[at]})

    size, rows = np.zeros(len(bounds) + 1, np.int64), np.zeros(len(bounds) + 1, np.int64)
    for r in keys.mapInArrow(run, "part long, size long, rows long").groupBy("part").agg(F.sum("size").alias("size"), F.sum("rows").alias("rows")).collect():
        size[r["part"]], rows[r["part"]] = r["size"], r["rows"]
    return size, rows


def find_splitters(keys: DataFrame, parts: int, tolerance: float = 0.002, probes: int = 32, group_bits: int = 0) -> Splitters:
    """Cut a table of (key long, size long), both without nulls, into parts of nearly equal size.

    A splitter is done when the size below it is within ``tolerance`` of a
    part's size from its target, or when no key lies between the two nearest
    probes.  Keys that differ only in their lowest ``group_bits`` are kept
    together unless that would break the tolerance.  The driver holds
    ``probes`` numbers for each part.
    """
    total = keys.agg(F.sum("size")).first()[0] or 0
    targets = [total * (p + 1) / parts for p in range(parts - 1)]
    low, high = [_LOW] * len(targets), [_HIGH] * len(targets)
    best: list[tuple[float, int]] = [(math.inf, _LOW)] * len(targets)
    open_ = list(range(len(targets)))
    while open_:
        tried: set[int] = set()
        for p in open_:
            step = max(1, (high[p] - low[p]) // probes)
            if high[p] - low[p] > 1 << group_bits:  # only boundaries between groups, as long as there are any
                step = max(1 << group_bits, step >> group_bits << group_bits)
            first = low[p] if step < 1 << group_bits else -(-low[p] >> group_bits << group_bits)
            tried.update(range(max(first, low[p]), high[p], step))
            tried.update((low[p], high[p]))
        bounds = np.array(sorted(tried), np.int64)
        size, rows = _below(keys, bounds)
        sums, counts = np.cumsum(size)[:-1], np.cumsum(rows)[:-1]
        left = []
        for p in open_:
            at = int(np.searchsorted(sums, targets[p], "right"))  # the first bound above the target
            for k in (at - 1, at):
                if 0 <= k < len(bounds):
                    best[p] = min(best[p], (abs(float(sums[k]) - targets[p]), int(bounds[k])))
            below, above = max(at - 1, 0), min(at, len(bounds) - 1)
            narrower = (int(bounds[below]), int(bounds[above]))
            settled = best[p][0] <= tolerance * total / parts or counts[above] - counts[below] <= 1 or narrower[1] - narrower[0] <= 1
            if not settled:
                low[p], high[p] = narrower
                left.append(p)
        open_ = left
    bounds = np.maximum.accumulate(np.array([b for _, b in best], np.int64)) if best else np.zeros(0, np.int64)
    return Splitters(bounds, _below(keys, bounds)[1])


def part_of(key: str | Column, bounds: np.ndarray) -> Column:
    """The part that a key belongs to."""
    shared = SparkSession.getActiveSession().sparkContext.broadcast(bounds)

    @F.pandas_udf("long")
    def part(keys):
        import pandas as pd

        return pd.Series(np.searchsorted(shared.value, keys.to_numpy(np.int64), "right"))

    return part(key)


def shard_by_size(docs: DataFrame, shards: int, *, doc_id: str = "doc_id", text: str = "text", overhead: int = 8, cell_bytes: int = 1 << 30) -> DataFrame:
    """Put every row into one of ``shards`` shards whose sizes are nearly equal.

    A row's size is the bytes of its text (none for null) plus ``overhead``.
    New columns, which replace columns of the same name: ``size``, ``shard``
    and ``slot``, the row's place in its shard, gapless from 0.  Rows are
    ordered by a hash of the text, then of the id, so equal texts are
    neighbours and mostly share a shard; a group of copies is split only where
    sizes would not come out even otherwise.  A single row is never split, so
    a shard may be off by the size of one row.  Repeated rows each get a slot.
    With fewer rows than shards some shards stay empty.

    Sorting works on cells of about ``cell_bytes``, so no task holds a shard.
    """
    text_hash = F.xxhash64(F.coalesce(text, F.lit("")))
    key = F.shiftleft(F.shiftright(text_hash, _GROUP_BITS), _GROUP_BITS).bitwiseOR(F.xxhash64(F.col(doc_id)).bitwiseAND((1 << _GROUP_BITS) - 1))
    size = F.coalesce(F.octet_length(text), F.lit(0)).cast("long") + overhead
    keys = saved(docs.select(key.alias("key"), size.alias("size")), "shard-keys")
    total = keys.agg(F.sum("size")).first()[0] or 0
    cells = max(1, math.ceil(total / shards / cell_bytes))  # of each shard
    cut = find_splitters(keys, shards * cells, group_bits=_GROUP_BITS)
    before = np.cumsum(cut.rows) - cut.rows
    first_slot = before - np.repeat(before[::cells], cells)
    spark = docs.sparkSession
    offsets = spark.createDataFrame([(i, i // cells, int(n)) for i, n in enumerate(first_slot)], "_cell long, shard int, _first long")
    keyed = docs.drop("size", "shard", "slot").withColumn("size", size).withColumn("_key", key)
    keyed = keyed.withColumn("_cell", part_of("_key", cut.bounds))
    place = F.row_number().over(Window.partitionBy("_cell").orderBy("_key", doc_id)) - 1
    placed = keyed.withColumn("_place", place).join(F.broadcast(offsets), "_cell")
    return placed.withColumn("slot", F.col("_first") + F.col("_place")).drop("_key", "_cell", "_place", "_first")


def document_shards(spark: SparkSession, tables: str) -> DataFrame:
    """All documents dealt to 24 shards of nearly equal bytes."""
    docs = read(spark, tables, "documents").select("doc_id", "text")
    docs = docs.withColumn("text_crc32", F.crc32(F.coalesce("text", F.lit("")).cast("binary")))
    placed = shard_by_size(docs, 24)
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))
