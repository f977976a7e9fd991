"""Group near-duplicate documents with DartMinHash signatures.

Each 5-word shingle of a document is a region as wide as its weight.  Hashed
darts hit the regions at random times; a document's signature keeps, for each
coordinate, the earliest dart that hits it.  Two documents agree in a
coordinate with a chance equal to their weighted Jaccard similarity.
Coordinates are joined in bands; documents that agree in a whole band are
candidates, whose texts are then compared exactly.

Texts with a long template in common fill large groups in which few are near
copies.  Those are found by their rarest shingles instead: two similar texts
always share one of them, and the template is not among them.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tollgate.llm import wordhash as wh
from tollgate.llm.tables import map_texts, perhaps_in, read, saved

_STEP = np.uint64(0x9E3779B97F4A7C15)


def shingles(texts: pa.Array | pa.ChunkedArray, length: int = 5) -> tuple[np.ndarray, np.ndarray]:
    """The row and the hash of every shingle; a text with fewer words is one shingle."""
    words = wh.words(texts, wh.LETTERS, fold=True)
    counts = words.counts()
    starts = np.cumsum(counts) - counts
    at = np.flatnonzero(words.rows[: max(0, len(words.rows) - length + 1)] == words.rows[length - 1 :]) if len(words.rows) >= length else np.zeros(0, np.int64)
    rows, hashes = [words.rows[at]], [wh.window_hashes_at(words.hashes, at, length)]
    for n in range(1, length):
        short = np.flatnonzero(counts == n)
        rows.append(short)
        hashes.append(wh.window_hashes_at(words.hashes, starts[short], n))
    rows, hashes = np.concatenate(rows), np.concatenate(hashes)
    order = np.lexsort((hashes, rows))
    return rows[order], hashes[order]


def _weighted(rows: np.ndarray, hashes: np.ndarray, by_count: bool) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each document's distinct shingles with their weights: 1, or how often they occur."""
    first = np.flatnonzero(np.concatenate([[True], (rows[1:] != rows[:-1]) | (hashes[1:] != hashes[:-1])])) if len(rows) else np.zeros(0, np.int64)
    weights = np.diff(np.append(first, len(rows))).astype(float) if by_count else np.ones(len(first))
    return rows[first], hashes[first], weights


def dart_signatures(rows: np.ndarray, elements: np.ndarray, weights: np.ndarray, n_rows: int, k: int) -> np.ndarray:
    """For every row and each of k coordinates, the time of the earliest dart; rows without elements have infinite times.

    Darts fall at a rate of one for each unit of weight and time.  A region of
    weights is cut at 0, 1, 2, 4 and so on, and every part has its own darts,
    so documents share the darts of what their weights have in common.  Only
    darts up to a time at which all coordinates are likely hit are thrown; rows
    with coordinates left go on with later ones.
    """
    times = np.full((n_rows, k), np.inf)
    total = np.bincount(rows, weights, n_rows)
    limit = np.full(n_rows, k * (math.log(k) + 5)) / np.maximum(total, 1e-300)
    while len(rows):
        low = 0.0
        while (part := np.flatnonzero(weights > low)).size:
            high = max(1.0, 2 * low)
            row, weight = rows[part], weights[part]
            state = wh.mix(elements[part] + np.array([high], np.uint64) * _STEP)
            time, until = np.zeros(len(part)), limit[row]
            while len(row):
                state = wh.mix(state + _STEP)
                time = time - np.log(((state >> np.uint64(11)).astype(float) + 0.5) * 2.0**-53) / (high - low)
                thrown = np.flatnonzero(time < until)
                row, weight, state, time, until = row[thrown], weight[thrown], state[thrown], time[thrown], until[thrown]
                place = wh.mix(state ^ _STEP)
                hit = low + (place >> np.uint64(32)).astype(float) * 2.0**-32 * (high - low) < weight
                np.minimum.at(times.reshape(-1), row[hit] * k + (place[hit] & np.uint64(0xFFFFFFFF)).astype(np.int64) % k, time[hit])
            low = high
        unfinished = np.isinf(times).any(axis=1)
        rest = unfinished[rows]
        rows, elements, weights = rows[rest], elements[rest], weights[rest]
        limit *= 2
    return times


def _bands(texts: pa.Array, bands: int, width: int, by_count: bool) -> list[list[int] | None]:
    rows, elements, weights = _weighted(*shingles(texts), by_count)
    times = dart_signatures(rows, elements, weights, len(texts), bands * width)
    values = wh.mix(times.view(np.uint64)).reshape(len(texts), bands, width)
    factors = wh.mix(np.arange(1, width + 1, dtype=np.uint64) * _STEP) | np.uint64(1)
    keys = wh.mix((values * factors).sum(axis=2, dtype=np.uint64) + np.arange(bands, dtype=np.uint64) * _STEP).view(np.int64)
    return [k.tolist() if found else None for k, found in zip(keys, np.isfinite(times[:, 0]))]


def _similarities(one: pa.Array, other: pa.Array, by_count: bool) -> np.ndarray:
    """The exact weighted Jaccard similarity of the texts in each row."""
    n = len(one)
    rows, hashes, weights = _weighted(*shingles(pa.concat_arrays([one, other])), by_count)
    order = np.lexsort((hashes, rows % n))
    row, hashes, weights = rows[order] % n, hashes[order], weights[order]
    both = np.flatnonzero((row[1:] == row[:-1]) & (hashes[1:] == hashes[:-1]))
    shared = np.bincount(row[both], np.minimum(weights[both], weights[both + 1]), n)
    return shared / np.maximum(np.bincount(row, weights, n) - shared, 1e-300)


def _linked(pairs: DataFrame, texts: DataFrame, similarity: float, by_count: bool) -> DataFrame:
    """The pairs (a, b) whose texts are similar enough."""
    for side in "ab":
        pairs = pairs.join(texts.select(F.col("id").alias(side), F.col("text").alias(f"text_{side}")), side)
    found = T.StructType([T.StructField("similarity", T.DoubleType())])
    compared = map_texts(pairs, "text_a", found, lambda p: {"similarity": _similarities(p["text_a"], p["text_b"], by_count)}, keep_text=False)
    return saved(compared.where(F.col("similarity") >= similarity).select("a", "b"), "similar-pairs")


def connected(links: DataFrame) -> DataFrame:
    """(id, label) for every end of a link (a, b): the least id that can be reached from it.

    Each step takes the least label among neighbours, then the label's own
    label, so long chains shorten fast.
    """
    both = saved(links.union(links.select("b", "a")).distinct(), "links")
    labels = saved(both.groupBy(F.col("a").alias("id")).agg(F.least("a", F.min("b")).alias("label")), "labels")
    while True:
        near = both.join(labels, both["b"] == labels["id"]).groupBy("a").agg(F.min("label").alias("near"))
        lower = labels.join(near, labels["id"] == near["a"]).select("id", "label", F.least("label", "near").alias("next"))
        ahead = labels.select(F.col("id").alias("next"), F.col("label").alias("ahead"))
        lower = saved(lower.join(ahead, "next").select("id", F.col("label").alias("old"), F.least("next", "ahead").alias("label")), "labels")
        changed = lower.where("old != label").limit(1).count()
        labels = lower.select("id", "label")
        if not changed:
            return labels


def _elements(texts: pa.Array, by_count: bool) -> tuple[np.ndarray, np.ndarray]:
    """Each text's shingles as a set; with ``by_count`` every repeat is an element of its own."""
    rows, hashes, weights = _weighted(*shingles(texts), by_count)
    if by_count:
        times = weights.astype(np.int64)
        nth = np.arange(times.sum()) - np.repeat(np.cumsum(times) - times, times)
        rows, hashes = np.repeat(rows, times), np.repeat(hashes, times)
        hashes = np.where(nth > 0, wh.mix(hashes + nth.astype(np.uint64) * _STEP), hashes)
    return rows, hashes


def _rarest(texts: pa.Array, by_count: bool, similarity: float, common: np.ndarray, counts: np.ndarray) -> dict[str, list]:
    """Of each text the number of elements and, rarest first, those of which similar texts share at least one."""
    rows, hashes = _elements(texts, by_count)
    at = np.minimum(np.searchsorted(common, hashes), max(0, len(common) - 1))
    often = np.where(common[at] == hashes, counts[at], 0) if len(common) else np.zeros(len(hashes), np.int64)
    hashes = hashes[np.lexsort((hashes, often, rows))].view(np.int64)
    sizes = np.bincount(rows, minlength=len(texts))
    ends = np.cumsum(sizes)
    kept = np.minimum(sizes, sizes - np.ceil(similarity * sizes - 1e-6).astype(np.int64) + 1)
    return {"n": sizes, "rarest": [hashes[end - n : end - n + k].tolist() for end, n, k in zip(ends.tolist(), sizes.tolist(), kept.tolist())]}


def _pairs_by_rarest(texts: DataFrame, similarity: float, by_count: bool, sampled: int = 20_000) -> DataFrame:
    """All pairs (a, b) of texts (id, class, text) that can be similar, but for those of one class.

    Elements are ordered by how many of a sample of texts have them.  Any order
    finds all similar pairs; this one keeps what many texts share out of the
    join.  With s elements in common at least, a text's first shared element
    has s - 1 others behind it; s is least for the shorter text, so fewer of
    its elements take part.
    """
    every = max(1, texts.count() // sampled)
    element = T.StructType([T.StructField("elements", T.ArrayType(T.LongType()))])

    def elements(batch: pa.RecordBatch) -> dict[str, object]:
        rows, hashes = _elements(batch.column("text"), by_count)
        cuts = np.cumsum(np.bincount(rows, minlength=batch.num_rows))[:-1]
        return {"elements": [part.tolist() for part in np.split(hashes.view(np.int64), cuts)]}

    sample = map_texts(texts.where(F.pmod(F.xxhash64("id"), F.lit(every)) == 0).select("id", "text"), "text", element, elements, keep_text=False)
    often = sample.select(F.explode("elements").alias("element")).groupBy("element").count().where("count > 2")
    often = often.orderBy(F.desc("count")).limit(1_000_000).toArrow()
    common, counts = often["element"].to_numpy().view(np.uint64), often["count"].to_numpy()
    order = np.argsort(common)
    shared = texts.sparkSession.sparkContext.broadcast((common[order], counts[order]))

    found = T.StructType([T.StructField("n", T.LongType()), T.StructField("rarest", T.ArrayType(T.LongType()))])
    rare = map_texts(texts, "text", found, lambda b: _rarest(b.column("text"), by_count, similarity, *shared.value), keep_text=False)
    rare = saved(rare.select("id", "class", "n", F.posexplode("rarest").alias("before", "element")), "rarest-shingles")

    # A large class is compared with the other texts that have the element, not with itself.
    classes = rare.groupBy("element", "class").count().groupBy("element")
    classes = classes.agg(F.max_by("class", F.struct("count", "class")).alias("largest"), F.count("*").alias("classes")).where("classes > 1")
    rare = rare.join(classes, "element").withColumn("in_largest", F.col("class") == F.col("largest"))
    least = 2 * similarity / (1 + similarity)
    short = rare.where(F.col("n") - F.col("before") >= least * F.col("n") - 1e-6)
    partners = F.when(F.col("in_largest"), F.array(F.lit(False))).otherwise(F.array(F.lit(False), F.lit(True)))
    short = short.select("element", F.explode(partners).alias("in_largest"), *(F.col(c).alias(f"{c}_a") for c in ("id", "class", "n", "before")))
    long = rare.select("element", "in_largest", *(F.col(c).alias(f"{c}_b") for c in ("id", "class", "n", "before")))
    needed = F.expr(f"{least / 2!r}D * (n_a + n_b) - 1e-6D")
    pairs = short.join(long, ["element", "in_largest"]).where("class_a != class_b AND n_a <= n_b")
    pairs = pairs.where(F.least(F.expr("n_a - before_a"), F.expr("n_b - before_b")) >= needed)
    return pairs.select(F.least("id_a", "id_b").alias("a"), F.greatest("id_a", "id_b").alias("b")).distinct()


def _join_groups(members: DataFrame, groups: DataFrame, most: float, how: str = "inner") -> DataFrame:
    """Join members of band groups with a table (key, size, ...) that has each group once.

    Groups of over ``most`` members go to all tasks, so that their members stay
    where they are.  With ``most`` a thousandth of all members there are fewer
    than a thousand such groups.
    """
    large = F.broadcast(groups.where(F.col("size") > most))
    others = members.join(large.select("key"), "key", "left_anti")
    return members.join(large, "key", how).unionByName(others.join(groups.where(F.col("size") <= most), "key", how))


def near_duplicates(
    docs: DataFrame, *, doc_id: str = "doc_id", text: str = "text", similarity: float = 0.8, by_count: bool = False, bands: int = 20, width: int = 5
) -> DataFrame:
    """One row (doc_id, text_id, class_id) for each document.

    ``text_id`` is the least id with exactly this text, ``class_id`` the least
    id of all documents that similar texts connect with it.  Similarity is that
    of the sets of 5-word shingles, or with ``by_count`` of the shingles with
    their counts.  Words are runs of letters and digits in any case; a text of
    fewer than five is one shingle.  Documents without words are classes of
    their own, as are unique texts.  Ids are integers; rows without one are
    left out, rows that share one get a row each.

    Equal texts are compared once.  In each band's group of texts, all are
    compared with the one that has most company over all bands, and, where that
    leaves them apart, with one drawn by lot for each band.  Texts of groups
    that are still in several classes are compared with all texts outside
    their class that share one of their rarest shingles, which every similar
    text does.  With 20 bands of 5 coordinates, two texts of similarity 0.8
    share a group with a chance of 99.96 %.
    """
    own = docs.where(F.col(doc_id).isNotNull()).select(F.col(doc_id).cast("long").alias("id"), F.col(text).alias("text"))
    keys = T.StructType([T.StructField("keys", T.ArrayType(T.LongType()))])
    hashed = own.withColumn("copy", F.md5(F.coalesce("text", F.lit("")).cast("binary")))
    sketches = saved(map_texts(hashed, "text", keys, lambda b: {"keys": _bands(b.column("text"), bands, width, by_count)}, keep_text=False), "sketches")
    copies = sketches.where("keys IS NOT NULL").groupBy("copy").agg(F.min("id").alias("text_id"), F.first("keys").alias("keys"))
    copies = saved(copies, "distinct-texts")
    members = copies.select("text_id", F.explode("keys").alias("key"))
    groups = members.groupBy("key").agg(F.count("*").alias("size"), F.min_by("text_id", F.xxhash64("text_id", "key")).alias("drawn")).where("size > 1")
    groups, most = saved(groups, "band-sizes"), copies.count() * bands / 1000
    members = saved(_join_groups(members, groups, most), "band-groups")
    company = members.groupBy("text_id").agg(F.sum("size").alias("company"))
    leaders = members.join(company, "text_id").groupBy("key", "size").agg(F.max_by("text_id", F.struct("company", -F.col("text_id"))).alias("leader"))
    led = _join_groups(members.drop("size"), saved(leaders, "band-leaders"), most).where("text_id != leader").select(F.col("text_id").alias("a"), F.col("leader").alias("b")).distinct()
    wanted = members.select(F.col("text_id").alias("id")).distinct()
    texts = saved(own.where(perhaps_in(wanted, "id")("id")).join(wanted, "id", "left_semi").dropDuplicates(["id"]), "compared-texts")
    links = _linked(led, texts, similarity, by_count)
    labels = connected(links)

    label = lambda side: labels.select(F.col("id").alias(side), F.col("label").alias(f"class_{side}"))
    drawn = members.where("text_id != drawn").select(F.col("text_id").alias("a"), F.col("drawn").alias("b")).distinct()
    apart = drawn.join(label("a"), "a", "left").join(label("b"), "b", "left").where("coalesce(class_a, a) != coalesce(class_b, b)")
    apart = saved(apart.select("a", "b").join(led, ["a", "b"], "left_anti"), "pairs-apart")
    if apart.limit(1).count():
        more = _linked(apart, texts, similarity, by_count)
        if more.limit(1).count():
            links = links.union(more)
            labels = connected(links)

    grouped = members.where("size > 2").join(labels.withColumnRenamed("id", "text_id"), "text_id", "left")
    grouped = grouped.select("key", "size", F.col("text_id").alias("id"), F.coalesce("label", "text_id").alias("class"))
    mixed = grouped.groupBy("key", "size").agg(F.min("class").alias("low"), F.max("class").alias("high")).where("low != high")
    mixed = _join_groups(grouped.drop("size"), saved(mixed.select("key", "size"), "mixed-groups"), most, "left_semi")
    mixed = saved(mixed.select("id", "class").distinct(), "texts-apart")
    if mixed.limit(1).count():
        compared = led.union(apart).select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))
        rest = _pairs_by_rarest(texts.select("id", "text").join(mixed, "id"), similarity, by_count).join(compared, ["a", "b"], "left_anti")
        more = _linked(saved(rest, "pairs-by-rarest"), texts, similarity, by_count)
        if more.limit(1).count():
            labels = connected(links.union(more))
    classes = copies.select("copy", "text_id").join(labels.withColumnRenamed("id", "text_id"), "text_id", "left")
    found = sketches.select("id", F.when(F.col("keys").isNotNull(), F.col("copy")).alias("copy")).join(classes, "copy", "left")
    return found.select(F.col("id").alias(doc_id), F.coalesce("text_id", "id").alias("text_id"), F.coalesce("label", "text_id", "id").alias("class_id"))


def remove_near_duplicates(docs: DataFrame) -> DataFrame:
    """The documents without those that are near-duplicates of one with a smaller id.

    Rows without an id stay; rows that share an id stay or go together.
    """
    gone = saved(near_duplicates(docs).where("doc_id != class_id").select("doc_id").distinct(), "near-duplicates")
    doubtful = perhaps_in(gone, "doc_id")("doc_id")
    return docs.where(~doubtful).union(docs.where(doubtful).join(gone, "doc_id", "left_anti").select(*docs.columns))


def document_classes(spark: SparkSession, tables: str) -> DataFrame:
    """The class of near-duplicates that each document belongs to."""
    return near_duplicates(read(spark, tables, "documents").select("doc_id", "text"))
