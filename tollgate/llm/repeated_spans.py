"""Remove passages that a document shares with an earlier one.

Every window of 13 consecutive words gets a Rabin-Karp hash.  The hashes are
counted over the corpus, and where a window also starts in a document with a
smaller id, its words are removed; overlapping windows merge into maximal
intervals.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tollgate.llm import wordhash as wh
from tollgate.llm.blocks import by_bucket, column, layout, pack_sorted, unpack_sorted
from tollgate.llm.histogram import find_splitters, part_of
from tollgate.llm.tables import read, saved, unused_name, with_columns

REMOVED = T.StructType([
    T.StructField("n_words", T.LongType()),
    T.StructField("n_removed", T.LongType()),
    T.StructField("removed_spans", T.ArrayType(T.StructType([T.StructField("start", T.IntegerType()), T.StructField("end", T.IntegerType())]))),
    T.StructField("kept_text", T.StringType()),
])


def _windows(table: pa.Table, text: str, window: int) -> tuple[wh.Words, np.ndarray, np.ndarray]:
    """The words of a block, where a window starts within one text, and the windows' hashes."""
    words = wh.words(table.column(text), wh.UNSPACED)
    hashes = wh.window_hashes(words.hashes, window)
    at = np.flatnonzero(words.rows[: len(hashes)] == words.rows[window - 1 :]) if len(hashes) else np.zeros(0, np.int64)
    return words, at, hashes[at]


def block_bounds(sizes: DataFrame, blocks: int, ranges: int = 4096) -> np.ndarray:
    """Where to cut a table of (key long, size long) into about so many blocks of similar size, in order of the keys.

    Keys don't repeat.  Only the bounds of ``ranges`` coarse parts are searched
    for; tasks then number the blocks inside each part by the size so far.  The
    driver gets eight bytes for each block.
    """
    total = sizes.agg(F.sum("size")).first()[0] or 0
    coarse = find_splitters(sizes, min(blocks, ranges), tolerance=0.2).bounds
    part = Window.partitionBy("part")
    own = F.greatest(F.lit(1), F.round(F.col("whole") * blocks / max(1, total)))
    sized = sizes.withColumn("part", part_of("key", coarse)).select(
        "key", "part", F.sum("size").over(part).alias("whole"), F.sum("size").over(part.orderBy("key")).alias("so_far")
    )
    first = sized.groupBy("part", F.floor(own * F.col("so_far") / (F.col("whole") + 1))).agg(F.min("key").alias("key"))
    return np.sort(first.select("key").toArrow()["key"].to_numpy())[1:]


def remove_repeated_spans(docs: DataFrame, *, doc_id: str = "doc_id", text: str = "text", window: int = 13, block_bytes: int = 8 << 20) -> DataFrame:
    """Add what is left of each document without the passages of earlier documents.

    New columns, which replace columns of the same name: ``n_words``,
    ``n_removed``, ``removed_spans`` (word positions, end exclusive) and
    ``kept_text``, the words left, joined by one space.  Windows are judged on
    the input, so a passage goes from all documents but the first, and stays
    whole where it repeats inside that document.

    ``doc_id`` is an integer.  Documents without an id come after all others;
    rows that share an id never count as earlier than one another, and stay in
    one block.  Null and empty texts have no words; texts under 13 words lose
    nothing.  A task holds one block of documents, so the size of a block, the
    longest text and the texts of one id bound its memory.
    """
    order = F.coalesce(F.col(doc_id).cast("long"), F.lit((1 << 63) - 1))
    sizes = docs.groupBy(order.alias("key")).agg(F.sum(F.coalesce(F.octet_length(text), F.lit(0)).cast("long")).alias("size"))
    sizes = saved(sizes, "document-sizes")
    n_blocks, bits = layout(sizes.agg(F.sum("size")).first()[0] or 0, block_bytes)
    rank, own = unused_name(docs, "_order"), unused_name(docs, "_block")
    blocks = docs.withColumn(rank, order).withColumn(own, part_of(rank, block_bounds(sizes, n_blocks)))
    schema = with_columns(docs.schema, REMOVED)

    def ask(table: pa.Table) -> pa.Table:
        block = table.column(own)[0].as_py()
        hashes = np.unique(_windows(table, text, window)[2])
        rows = [(bucket, block, pack_sorted(hashes[part])) for bucket, part in by_bucket(hashes, bits)]
        return pa.table([pa.array([r[k] for r in rows], t) for k, t in enumerate((pa.int64(), pa.int64(), pa.binary()))], ["bucket", "block", "hashes"])

    def answer(table: pa.Table) -> pa.Table:
        """For each block, which of its hashes an earlier block has too."""
        table = table.sort_by("block")
        hashes = [unpack_sorted(x, np.uint64) for x in column(table, "hashes")]
        every = np.concatenate(hashes)
        sort = np.argsort(every, kind="stable")
        seen = np.zeros(len(every), bool)
        seen[sort[1:]] = every[sort[1:]] == every[sort[:-1]]
        parts = np.split(seen, np.cumsum([len(h) for h in hashes])[:-1])
        some = [k for k, part in enumerate(parts) if part.any()]
        rows = table.select(["block", "bucket"]).take(pa.array(some, pa.int64()))
        return rows.append_column("seen", pa.array([np.packbits(parts[k]).tobytes() for k in some], pa.binary()))

    def finish(table: pa.Table, answers: pa.Table) -> pa.Table:
        if not table.num_rows:
            return _result(table, [], schema)
        table = table.sort_by(rank)
        words, at, hashes = _windows(table, text, window)
        known, first, which = np.unique(hashes, return_index=True, return_inverse=True)
        seen = np.zeros(len(known), bool)
        answered = dict(zip(column(answers, "bucket"), column(answers, "seen")))
        for bucket, part in by_bucket(known, bits):
            if bucket in answered:
                seen[part] = np.unpackbits(np.frombuffer(answered[bucket], np.uint8), count=part.stop - part.start)
        ids = table.column(rank).to_numpy()
        repeated = seen[which] | (ids[words.rows[at]] > ids[words.rows[at[first]]][which])
        change = np.zeros(len(words.hashes) + 1, np.int64)
        np.add.at(change, at[repeated], 1)
        np.add.at(change, at[repeated] + window, -1)
        gone = np.cumsum(change[:-1]) > 0
        rows = []
        ends = np.cumsum(words.counts()).tolist()
        any_gone = np.bincount(words.rows[gone], minlength=table.num_rows)
        for row, (body, start, end, removed) in enumerate(zip(column(table, text), [0, *ends], ends, any_gone.tolist())):
            left = (body or "").encode().split()
            spans = []
            if removed:
                edges = np.flatnonzero(np.diff(np.concatenate([[False], gone[start:end], [False]]).astype(np.int8))).tolist()
                spans = list(zip(edges[::2], edges[1::2]))
                left = [w for a, b in zip([0, *edges[1::2]], [*edges[::2], end - start]) for w in left[a:b]]
            rows.append((end - start, removed, [{"start": a, "end": b} for a, b in spans], b" ".join(left).decode()))
        return _result(table, rows, schema)

    # Both uses of the blocks have the same columns, so Spark shuffles the texts once.
    asked = blocks.groupBy(own).applyInArrow(ask, "bucket long, block long, hashes binary")
    answers = asked.groupBy("bucket").applyInArrow(answer, "block long, bucket long, seen binary")
    return blocks.groupBy(own).cogroup(answers.groupBy("block")).applyInArrow(finish, schema)


def _result(table: pa.Table, rows: list[tuple], schema: T.StructType) -> pa.Table:
    from pyspark.sql.pandas.types import to_arrow_schema

    new = dict(zip(REMOVED.names, zip(*rows))) if rows else {name: () for name in REMOVED.names}
    fields = to_arrow_schema(schema)
    return pa.table([pa.array(new[f.name], f.type) if f.name in new else table.column(f.name) for f in fields], [f.name for f in fields])


def document_repeats(spark: SparkSession, tables: str) -> DataFrame:
    """What each document keeps once passages of earlier documents are removed."""
    kept = remove_repeated_spans(read(spark, tables, "documents").select("doc_id", "text"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"), "removed_spans")
