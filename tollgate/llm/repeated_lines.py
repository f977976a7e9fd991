"""Drop lines that many documents share, such as licences, menus and footers.

Lines are exploded, normalised and hashed.  Spark counts in how many documents
each long line occurs and which of them has the largest id; that one keeps its
lines, and all others lose theirs.  What is left is put together by position.

A document sends the hashes and positions of its long lines, never their text.
All of this is built from Spark's own functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tollgate.llm.tables import read, saved

_BLANKS = " \t\n\v\f\r"
_CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
#: A line held by more than one in so many of all repeats is joined by broadcast: there are at most so many such lines.
_HOT = 1000


def _lines(text: Column) -> Column:
    return F.split(F.coalesce(text, F.lit("")), "\n")


def _keys(text: Column) -> Column:
    """What lines are compared by: A-Z in lower case, without blanks at both ends."""
    return F.transform(_lines(F.translate(text, _CAPITALS, _CAPITALS.lower())), lambda line: F.btrim(line, F.lit(_BLANKS)))


def _hashes(key: str) -> list[Column]:
    """128 bits, so that different lines don't meet even in very large corpora."""
    return [F.xxhash64(key).alias("low"), F.xxhash64(F.lit(1), key).alias("high")]


def common_lines(docs: DataFrame, id: str, text: str, least_chars: int, least_docs: int) -> DataFrame:
    """(low, high, n_docs, keeper): hashes of the long lines that are in at least so many documents."""
    long = F.filter(_keys(F.col(text)), lambda key: F.length(key) >= least_chars)
    each = docs.select(F.col(id).alias("id"), F.explode(F.array_distinct(long)).alias("key")).select("id", *_hashes("key"))
    counts = each.groupBy("low", "high").agg(F.count(F.lit(1)).alias("n_docs"), F.max("id").alias("keeper"))
    return counts.where(F.col("n_docs") >= least_docs)


def _dropped_places(docs: DataFrame, common: DataFrame, least_chars: int) -> DataFrame:
    """(id, version, places): which lines each document loses.  ``docs`` has the columns id, version and text.

    The few lines that are everywhere are found by broadcast, and their rows
    are then spread over all tasks of the join that looks for the others.
    """
    repeats = common.agg(F.sum("n_docs")).first()[0] or 0
    hot = common.where(F.col("n_docs") * _HOT > repeats).select("low", "high", F.struct("keeper").alias("hot"))
    rest = common.where(F.col("n_docs") * _HOT <= repeats).select("low", "high", F.struct("keeper").alias("found"))
    lines = docs.select("id", "version", F.posexplode(_keys(F.col("text"))).alias("place", "key")).where(F.length("key") >= least_chars)
    lines = lines.select("id", "version", "place", *_hashes("key")).join(F.broadcast(hot), ["low", "high"], "left")
    spread = F.when(F.col("hot").isNull(), F.col("low")).otherwise(F.xxhash64("version", "place"))
    lines = lines.withColumn("low", spread).join(rest, ["low", "high"], "left")
    line = lines.select("id", "version", "place", F.coalesce("hot", "found").alias("line")).where("line IS NOT NULL AND NOT id <=> line.keeper")
    return line.groupBy("id", "version").agg(F.sort_array(F.collect_set("place")).alias("places"))


def drop_common_lines(docs: DataFrame, id: str = "doc_id", text: str = "text", least_chars: int = 40, least_docs: int = 5) -> DataFrame:
    """The documents without lines of ``least_chars`` characters or more that ``least_docs`` documents or more share.

    Of the documents that share a line, the one with the largest id keeps it,
    wherever it has it.  Adds ``n_lines``, counted before dropping, and
    ``n_dropped``; they replace columns of the same name.  A null or empty text
    is one empty line and becomes an empty text.  Each row counts as a
    document; rows that share the largest id all keep the line.  A null id is
    smaller than all others.
    """
    # Equal rows lose the same lines, so the id and a hash of the text name a document.
    version = F.xxhash64(text, F.length(text))
    common = saved(common_lines(docs, id, text, least_chars, least_docs), "common-lines")
    places = _dropped_places(docs.select(F.col(id).alias("id"), version.alias("version"), F.col(text).alias("text")), common, least_chars)
    places = places.select(F.struct("id", "version").alias("dropped_from"), "places")
    rows = docs.select(F.struct(*docs.columns).alias("doc"), F.struct(F.col(id).alias("id"), version.alias("version")).alias("document"))
    joined = rows.join(places, F.col("document").eqNullSafe(F.col("dropped_from")), "left")
    joined = joined.withColumns({"lines": _lines(F.col(f"doc.{text}")), "places": F.coalesce("places", F.array().cast("array<int>"))})
    # What lies between two dropped lines stays.
    edges = F.concat(F.array(F.lit(-1)), "places", F.array(F.size("lines")))
    joined = joined.withColumn("edges", edges)
    kept = F.expr("flatten(transform(sequence(1, size(edges) - 1), i -> slice(lines, edges[i - 1] + 2, edges[i] - edges[i - 1] - 1)))")
    own = [F.array_join(kept, "\n").alias(c) if c == text else F.col(f"doc.`{c}`") for c in docs.columns if c not in ("n_lines", "n_dropped")]
    return joined.select(*own, F.size("lines").cast("long").alias("n_lines"), F.size("places").cast("long").alias("n_dropped"))


def document_lines(spark: SparkSession, tables: str) -> DataFrame:
    """How many lines every document loses to others, and a digest of what it keeps."""
    kept = drop_common_lines(read(spark, tables, "documents").select("doc_id", "text"))
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))
