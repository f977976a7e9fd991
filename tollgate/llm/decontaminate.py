"""Find benchmark passages in a corpus by winnowed fingerprints.

A passage is a window of 13 consecutive words of a benchmark item, or the whole
item if it is shorter.  From every window only the least hash of its 5-word
grams is kept as a fingerprint (winnowing), so two texts that share a window
always share a fingerprint.  Corpus fingerprints that also occur in the
benchmark are extended to the full window and compared there.

A small benchmark is sent to all tasks and the corpus passes by it once,
without being shuffled.  Of a large one, all tasks get a filter of its
fingerprints; only the windows that pass it are joined with the benchmark's.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tollgate.llm import wordhash as wh
from tollgate.llm.tables import is_marked, map_texts, marked_places, perhaps_in, read, saved, unused_name

HITS = T.StructType([
    T.StructField("n_words", T.LongType()),
    T.StructField("n_hit", T.LongType()),
    T.StructField("hit_spans", T.ArrayType(T.StructType([T.StructField("start", T.IntegerType()), T.StructField("end", T.IntegerType())]))),
    T.StructField("item_ids", T.ArrayType(T.StringType())),
])


def _least(hashes: np.ndarray, length: int, gram: int) -> np.ndarray:
    """For every window the least hash of its grams."""
    gram = min(gram, length)
    return wh.sliding_min(wh.window_hashes(hashes, gram), length - gram + 1)


def _item_windows(texts: pa.Array | pa.ChunkedArray, window: int, gram: int) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
    """For every length that windows of some items have: the windows' hashes, items and fingerprints."""
    words = wh.words(texts, wh.LETTERS, fold=True)
    lengths = np.minimum(words.counts(), window)
    for n in np.unique(lengths[lengths > 0]).tolist():
        at = np.arange(len(words.hashes) - n + 1)
        at = at[(words.rows[at] == words.rows[at + n - 1]) & (lengths[words.rows[at]] == n)]
        yield n, wh.window_hashes(words.hashes, n)[at], words.rows[at], _least(words.hashes, n, gram)[at]


def _candidates(words: wh.Words, length: int, gram: int, shared: Callable[[np.ndarray], np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """First words and hashes of the windows with a shared fingerprint."""
    if len(words.hashes) < length:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    least = _least(words.hashes, length, gram)
    runs = np.flatnonzero(np.concatenate([[True], least[1:] != least[:-1]]))  # one fingerprint for each run
    found = shared(least[runs])
    lengths = np.diff(np.append(runs, len(least)))[found]
    at = np.repeat(runs[found] - np.cumsum(lengths) + lengths, lengths) + np.arange(lengths.sum())
    at = at[words.rows[at] == words.rows[at + length - 1]]
    return at, wh.window_hashes_at(words.hashes, at, length)


class Passages:
    """Windows of one length of some benchmark items, found through their fingerprints."""

    def __init__(self, length: int, windows: np.ndarray, items: np.ndarray, prints: np.ndarray, gram: int):
        order = np.argsort(windows, kind="stable")
        self.length, self.gram, self.prints = length, gram, np.unique(prints)
        self.windows, self.items = windows[order], items[order]

    def find(self, words: wh.Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """First words of matching windows, and for each how many items hold it, from which place in ``items`` on."""
        at, found = _candidates(words, self.length, self.gram, lambda prints: np.isin(prints, self.prints))
        first, last = np.searchsorted(self.windows, found, "left"), np.searchsorted(self.windows, found, "right")
        hit = last > first
        return at[hit], (last - first)[hit], first[hit]


def _joined_passages(docs: DataFrame, items: DataFrame, text: str, window: int, gram: int, bits: int) -> DataFrame:
    """The documents with the columns ``hit_spans`` and ``item_ids``, by a join of windows.

    Equal texts are looked up once.  Windows pass a filter of 2**bits places first.
    """
    spark = docs.sparkSession
    mask = np.uint64((1 << bits) - 1)

    def passages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in wh.slices(batch, "item_text"):
                for n, windows, rows, prints in _item_windows(part.column("item_text"), window, gram):
                    columns = [np.full(len(rows), n), windows.view(np.int64), (prints & mask).view(np.int64)]
                    yield pa.RecordBatch.from_arrays([*map(pa.array, columns), part.column("item").take(pa.array(rows))], ["length", "hash", "place", "item"])

    known = saved(items.distinct().mapInArrow(passages, "length long, hash long, place long, item string").distinct(), "passages")
    lengths = [row.length for row in known.select("length").distinct().collect()]  # at most ``window``
    filtered = spark.sparkContext.broadcast(marked_places(known.select("place"), bits))

    def candidates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shared = lambda prints: is_marked(filtered.value, (prints & mask).view(np.int64))
        for batch in batches:
            for part in wh.slices(batch, "text"):
                words = wh.words(part.column("text"), wh.LETTERS, fold=True)
                begins = np.cumsum(words.counts()) - words.counts()
                for n in lengths:
                    at, hashes = _candidates(words, n, gram, shared)
                    rows = words.rows[at]
                    columns = [np.full(len(at), n), hashes.view(np.int64), at - begins[rows]]
                    yield pa.RecordBatch.from_arrays([part.column("copy").take(pa.array(rows)), *map(pa.array, columns)], ["copy", "length", "hash", "start"])

    copy = F.md5(F.coalesce(F.col(text), F.lit("")).cast("binary"))
    found = docs.select(copy.alias("copy"), F.col(text).alias("text")).mapInArrow(candidates, "copy string, length long, hash long, start long")
    span = F.struct(F.col("start").cast("int").alias("start"), (F.col("start") + F.col("length")).cast("int").alias("end"))
    hits = found.distinct().join(known, ["length", "hash"]).groupBy("copy").agg(F.collect_set(span).alias("hit_spans"), F.collect_set("item").alias("item_ids"))
    hits = saved(hits, "passages-in-texts")

    own = unused_name(docs, "_copy")
    docs = docs.drop("hit_spans", "item_ids").withColumn(own, copy)
    doubtful = perhaps_in(hits, "copy")(own)
    none = [F.array().cast(HITS[name].dataType).alias(name) for name in ("hit_spans", "item_ids")]
    looked_up = docs.where(doubtful).join(hits.withColumnRenamed("copy", own), own, "left")
    looked_up = looked_up.select(*docs.columns, *(F.coalesce(name, empty).alias(name) for name, empty in zip(("hit_spans", "item_ids"), none)))
    return docs.where(~doubtful).select("*", *none).union(looked_up).drop(own)


def mark_passages(
    docs: DataFrame, items: DataFrame, *, text: str = "text", item_id: str = "item_id", item_text: str = "text",
    window: int = 13, gram: int = 5, most_broadcast: int = 8 << 20, keep_text: bool = True,
) -> DataFrame:
    """Add what each document shares with the benchmark items.

    New columns: ``n_words``; ``n_hit``, the words inside any shared passage;
    ``hit_spans``, the shared stretches as word positions (end exclusive);
    ``item_ids``, the distinct items concerned, sorted as strings.  They
    replace columns of the same name.  Words are runs of ASCII letters and
    digits and of all other non-ASCII characters, without regard to the case
    of A-Z.

    Every row counts for itself, repeated rows too.  Null and empty texts have
    no words and no hits; an item without words is never found; an item
    without an id makes hits but is not listed.  An empty benchmark gives no
    hits.  A benchmark of over ``most_broadcast`` bytes is joined with the
    documents' windows; the documents are then read three times, however large
    it is, and only those with hits are shuffled.
    """
    spark = docs.sparkSession
    items = items.select(F.col(item_id).cast("string").alias("item"), F.col(item_text).alias("item_text")).where("item_text != ''")
    size = items.agg(F.sum(F.octet_length("item_text") + F.coalesce(F.octet_length("item"), F.lit(0)))).first()[0] or 0
    if size > most_broadcast:
        bits = min(29, max(20, size.bit_length()))  # a place for each byte, up to 64 MB of places
        docs = _joined_passages(docs, items, text, window, gram, bits)
        return map_texts(docs, text, HITS, lambda batch: _mark(batch, text, [], np.zeros(0, object), True), keep_text)
    small = items.toArrow()
    passages = [Passages(*found, gram) for found in _item_windows(small["item_text"], window, gram)]
    shared = spark.sparkContext.broadcast((passages, np.array(small["item"].to_pylist(), object)))
    return map_texts(docs, text, HITS, lambda batch: _mark(batch, text, *shared.value, False), keep_text)


def _mark(batch: pa.RecordBatch, text: str, passages: list[Passages], names: np.ndarray, joined: bool) -> dict[str, object]:
    words = wh.words(batch.column(text), wh.LETTERS, fold=True)
    change = np.zeros(len(words.hashes) + 1, np.int64)
    pairs = [np.zeros(0, np.int64)]
    for p in passages:
        at, count, first = p.find(words)
        np.add.at(change, at, 1)
        np.add.at(change, at + p.length, -1)
        places = np.repeat(first - np.cumsum(count) + count, count) + np.arange(count.sum())
        pairs.append(np.unique(np.repeat(words.rows[at], count) * len(names) + p.items[places]))
    n_words = words.counts()
    ends = np.cumsum(n_words)
    found = [set() for _ in range(words.n_rows)]
    for pair in np.unique(np.concatenate(pairs)).tolist():
        if (name := names[pair % len(names)]) is not None:
            found[pair // len(names)].add(name)
    if joined:  # what a join has found
        for row, (spans, ids) in enumerate(zip(batch.column("hit_spans").to_pylist(), batch.column("item_ids").to_pylist())):
            found[row].update(ids)
            for span in spans:
                change[ends[row] - n_words[row] + span["start"]] += 1
                change[ends[row] - n_words[row] + span["end"]] -= 1
    hit = np.cumsum(change[:-1]) > 0
    new_row = np.concatenate([[True], words.rows[1:] != words.rows[:-1]])[: len(hit)]
    starts = np.flatnonzero(hit & (~np.concatenate([[False], hit])[: len(hit)] | new_row))
    stops = np.flatnonzero(hit & (~np.concatenate([hit[1:], [False]])[: len(hit)] | np.append(new_row[1:], True)[: len(hit)])) + 1
    spans = [[] for _ in range(words.n_rows)]
    for row, a, b in zip(words.rows[starts].tolist(), starts.tolist(), stops.tolist()):
        begin = int(ends[row] - n_words[row])
        spans[row].append({"start": a - begin, "end": b - begin})
    return {
        "n_words": n_words, "n_hit": np.bincount(words.rows[hit], minlength=words.n_rows).astype(np.int64),
        "hit_spans": spans, "item_ids": [sorted(x) for x in found],
    }


def contaminated() -> Column:
    """True if benchmark passages make up a twentieth of a document's words or more."""
    return (F.col("n_hit") > 0) & (20 * F.col("n_hit") >= F.col("n_words"))


def remove_contaminated(docs: DataFrame, items: DataFrame) -> DataFrame:
    """The documents, with their own columns, that benchmark passages make up less than a twentieth of."""
    own = docs.select(F.col("text"), F.struct(*docs.columns).alias("row")) if set(HITS.names) & set(docs.columns) else docs
    kept = mark_passages(own, items).where(~contaminated())
    return kept.select("row.*") if "row" in kept.columns and own is not docs else kept.select(*docs.columns)


def benchmark_overlap(spark: SparkSession, tables: str) -> DataFrame:
    """For each document, how many of its words stand in passages of the benchmark, and of which items."""
    marked = mark_passages(read(spark, tables, "documents").select("doc_id", "text"), read(spark, tables, "benchmark"), keep_text=False)
    return marked.select(
        "doc_id", "n_words", "n_hit", F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"), contaminated().alias("contaminated"), "hit_spans",
    )
