"""Draw the documents that look most like a target set, by importance weights.

Texts become bags of hashed features: runs of consecutive words.  A bucket's
gain says how much more often its features occur in the target than in the
corpus; a document's weight is the sum of its gains.  Random noise is added
before the highest scores are drawn, so the sample follows the weights without
being the same few documents each time.

Words are found by Arrow's own kernels for a whole batch at once.  Each
different word, and each different pair of a run and the next word, is hashed
once; everything else is arithmetic on their numbers.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tollgate.llm.tables import draws, map_texts, read, saved, unused_name
from tollgate.llm.wordhash import own_texts, slices

#: What separates words: everything in ASCII but digits and letters, once letters are in lower case.
_GAPS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"

WEIGHTS = T.StructType([T.StructField(name, T.LongType()) for name in ("n_words", "n_features", "weight", "score")])


def _segment_sums(values: np.ndarray, edges: np.ndarray) -> np.ndarray:
    """The sum of the values between each two edges; exact for integers."""
    sums = np.concatenate([np.zeros(1, np.int64), np.cumsum(values, dtype=np.int64)])
    return sums[edges[1:]] - sums[edges[:-1]]


def features(texts: pa.Array, longest: int, buckets: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For runs of 1 to ``longest`` words: the bucket of every run, and where each text's runs begin and end."""
    split = pc.split_pattern_regex(pc.ascii_lower(own_texts(texts)), pattern=_GAPS)
    words, rows = pc.list_flatten(split), pc.list_parent_indices(split)
    some = pc.not_equal(words, "")
    coded, rows = pc.dictionary_encode(words.filter(some)), rows.filter(some).to_numpy()
    index = coded.indices.to_numpy().astype(np.int64)
    vocabulary = [word.encode() for word in coded.dictionary.to_pylist()]
    hashes = [zlib.crc32(word) for word in vocabulary]
    runs = index  # the number of the run that begins at each word
    for length in range(1, longest + 1):
        if length > 1:
            whole = rows[: len(rows) - length + 1] == rows[length - 1 :]
            pairs, runs = np.unique(runs[: len(whole)] * len(vocabulary) + index[length - 1 :], return_inverse=True)
            before, word = np.divmod(pairs, max(1, len(vocabulary)))
            hashes = [zlib.crc32(b" " + vocabulary[w], hashes[b]) for b, w in zip(before.tolist(), word.tolist())]
        else:
            whole = np.ones(len(rows), bool)
        bucket = np.array(hashes, np.int64) % buckets
        edges = np.searchsorted(rows[: len(whole)][whole], np.arange(len(texts) + 1))
        yield bucket[runs[whole]], edges


def bucket_counts(docs: DataFrame, text: str, longest: int, buckets: int) -> np.ndarray:
    """How many features of all texts fall into each bucket.

    Each task adds up its own texts, so it sends at most one row per bucket.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for batch in batches:
            for part in slices(batch, text):
                for found, _ in features(part.column(text), longest, buckets):
                    total += np.bincount(found, minlength=buckets)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["bucket", "found"])

    found = docs.select(text).mapInArrow(count, "bucket long, found long").groupBy("bucket").agg(F.sum("found").alias("found")).toArrow()
    total = np.zeros(buckets, np.int64)
    total[found["bucket"].to_numpy()] = found["found"].to_numpy()
    return total


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """A thousand times the logarithm of how much likelier each bucket is in the target, with one added to every count."""
    size = len(corpus)
    have, want = int(corpus.sum()) + size, int(target.sum()) + size
    return np.array([math.floor(1000 * math.log((t + 1) * have / ((s + 1) * want))) for s, t in zip(corpus.tolist(), target.tolist())], np.int64)


def _noise(draw: int) -> int:
    """Gumbel noise from a random number below 2**32, in thousandths."""
    return math.floor(-1000 * math.log(-math.log((draw + 0.5) / 4294967296)))


def importance_weights(
    docs: DataFrame, target: DataFrame, id: str = "doc_id", text: str = "text", longest: int = 1, buckets: int = 10_000, seed: int = 2024
) -> DataFrame:
    """The documents without their text, with ``n_words``, ``n_features``, ``weight`` and ``score``.

    ``target`` has the text column too.  Features are runs of 1 to ``longest``
    words; a document without any has weight 0.  Null texts have no words.
    The noise in ``score`` depends on id and seed alone.  New columns replace
    columns of the same name.
    """
    gains = bucket_gains(bucket_counts(docs, text, longest, buckets), bucket_counts(target, text, longest, buckets))
    drawn = unused_name(docs, "draw")

    def weigh(batch: pa.RecordBatch) -> dict[str, object]:
        counts, weight = [], 0
        for bucket, edges in features(batch.column(text), longest, buckets):
            counts.append(np.diff(edges))
            weight = weight + _segment_sums(gains[bucket], edges)
        noise = np.array([_noise(x) for x in batch.column(drawn).to_pylist()], np.int64)
        return {"n_words": counts[0], "n_features": sum(counts), "weight": weight, "score": weight + noise}

    return map_texts(docs.withColumn(drawn, draws(seed, id, 1)[0]), text, WEIGHTS, weigh, keep_text=False).drop(drawn)


def draw_highest(weighed: DataFrame, id: str = "doc_id", percent: int = 10, least_words: int = 20) -> DataFrame:
    """Add ``rank``: 1, 2, 3 and so on for the highest scores, null for documents that are not drawn.

    ``percent`` of the documents with ``least_words`` words or more are drawn,
    rounded down.  Ties go to the smaller id; null ids come last.  Rows are
    sorted over all tasks and numbered within each; the driver sees nothing but
    each task's number of rows.
    """
    able, place = unused_name(weighed, "able"), unused_name(weighed, "place")
    rows = weighed.drop("rank").withColumn(able, F.col("n_words") >= least_words)
    order = [F.col(able).desc(), F.col("score").desc(), F.col(id).asc_nulls_last()]
    # The id that Spark gives to each row holds the task in its upper and the position in its lower 33 bits.
    rows = saved(rows.orderBy(*order).withColumn(place, F.monotonically_increasing_id()), "sorted-scores")
    task = F.shiftright(place, 33)
    counts = rows.where(able).groupBy(task.alias("task")).count().orderBy("task").collect()
    starts, total = {}, 0
    for r in counts:
        starts[r["task"]] = total
        total += r["count"]
    first = rows.sparkSession.createDataFrame(list(starts.items()), "task long, first long")
    rank = F.col("first") + F.col(place).bitwiseAND((1 << 33) - 1) + 1
    ranked = rows.join(F.broadcast(first), task == F.col("task"), "left")
    return ranked.select(*[c for c in rows.columns if c not in (able, place)], F.when(F.col(able) & (rank <= total * percent // 100), rank).alias("rank"))


def document_importance(spark: SparkSession, tables: str) -> DataFrame:
    """How much every document resembles the benchmark, and which tenth of them is drawn."""
    docs, target = (read(spark, tables, name) for name in ("documents", "benchmark"))
    weighed = importance_weights(docs.select("doc_id", "text"), target.select("text"))
    return draw_highest(saved(weighed, "importance-weights")).select("doc_id", "n_features", "weight", "score", "rank")
