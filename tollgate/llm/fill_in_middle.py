"""Rearrange documents so that a model learns to fill in a missing middle.

A text is cut at two random places into prefix, middle and suffix, and the
middle is moved to the end.  Cuts are made in UTF-8 bytes and reported in
characters.  To convert between the two, only the characters of more than one
byte are recorded, each with its excess bytes; everything between them is plain
arithmetic, so the index of an ASCII text is empty however long the text is.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tollgate.llm.tables import draws, map_texts, read, unused_name
from tollgate.llm.wordhash import UNSPACED, own_texts, text_bytes

#: What begins the prefix, the suffix and the middle.
MARKERS = ("<P>", "<S>", "<M>")

FILLED = T.StructType([
    T.StructField("n_units", T.LongType()), T.StructField("form", T.StringType()), T.StructField("output", T.StringType()),
    T.StructField("prefix_chars", T.LongType()), T.StructField("middle_chars", T.LongType())])


@dataclass
class CharacterIndex:
    """Where the characters of more than one byte are, and how many bytes beyond one they take up to there."""

    first_bytes: np.ndarray
    excess: np.ndarray  # before each of them, and in total

    @classmethod
    def of(cls, data: np.ndarray) -> CharacterIndex:
        first = np.flatnonzero(data >= 0xC0)
        more = 1 + (data[first] >= 0xE0).astype(np.int64) + (data[first] >= 0xF0)
        return cls(first, np.concatenate([np.zeros(1, np.int64), np.cumsum(more)]))

    def characters(self, at: np.ndarray) -> np.ndarray:
        """How many characters lie before byte positions that begin one."""
        return at - self.excess[np.searchsorted(self.first_bytes, at)]

    def bytes(self, at: np.ndarray) -> np.ndarray:
        """Where in bytes the characters at these positions begin."""
        return at + self.excess[np.searchsorted(self.first_bytes - self.excess[:-1], at)]


def _token_ends(offsets: np.ndarray, data: np.ndarray) -> np.ndarray:
    """Where tokens end: a token is a word with the blanks before it, or the blanks at the end of a text."""
    word = UNSPACED[data]
    last = np.zeros(len(data), bool)
    last[offsets[1:][np.diff(offsets) > 0] - 1] = True
    before_blank = np.concatenate([~word[1:], np.ones(min(1, len(data)), bool)])
    return np.flatnonzero(last | word & before_blank) + 1


def _cut(column: pa.Array, drawn: np.ndarray, unit: str) -> tuple[np.ndarray, ...]:
    """For each text: its number of units, where its parts begin and end in bytes, and the lengths of prefix and middle in characters."""
    offsets, data = text_bytes(column)
    start, end = offsets[:-1], offsets[1:]
    index = CharacterIndex.of(data)
    if unit == "characters":
        first = index.characters(start)
        count = index.characters(end) - first
    else:
        ends = np.concatenate([np.zeros(1, np.int64), _token_ends(offsets, data)])
        first = np.searchsorted(ends, start, "right") - 1
        count = np.searchsorted(ends, end, "right") - 1 - first
    cuts = np.sort(drawn[:, :2] % (count + 1)[:, None], axis=1).T
    if unit == "characters":
        one, two = (index.bytes(first + k) for k in cuts)
    else:
        one, two = (np.where(k > 0, ends[first + k], start) for k in cuts)
    places = [index.characters(at) for at in (start, one, two)]
    return count, start, one, two, end, places[1] - places[0], places[2] - places[1]


def fill_in_middle(
    docs: DataFrame, id: str = "doc_id", text: str = "text", seed: int = 42, percent: int = 50, suffix_first: int = 80,
    unit: str = "tokens", markers: tuple[str, str, str] = MARKERS, keep_text: bool = True,
) -> DataFrame:
    """Add ``output``, the rearranged text, its ``form``, and how it was cut.

    ``percent`` of the texts are rearranged, and of these ``suffix_first``
    percent get the form "spm": suffix, prefix, middle.  Others get "psm":
    prefix, suffix, middle.  The rest stay "plain", as do empty texts and those
    that hold a marker; their ``prefix_chars`` and ``middle_chars`` are null.
    ``unit`` tells where cuts fall: after "tokens" or after "characters";
    ``n_units`` counts them.

    The cuts depend on the id and the seed alone, so a rerun gives the same
    rows, and rows that share an id and a text share their cuts.  A null text
    is an empty one.  New columns replace columns of the same name.
    """
    drawn = unused_name(docs, "draws")
    prefix, suffix, middle = (m.encode() for m in markers)

    def rearrange(batch: pa.RecordBatch) -> dict[str, object]:
        texts = own_texts(batch.column(text))
        random = np.array(batch.column(drawn).flatten().to_numpy(), np.int64).reshape(-1, 4)
        count, start, one, two, end, n_prefix, n_middle = _cut(texts, random, unit)
        marked = reduce(pc.or_, [pc.match_substring(texts, m) for m in markers]).to_numpy(zero_copy_only=False)
        plain = (start == end) | marked | (random[:, 2] % 100 >= percent)
        swapped = random[:, 3] % 100 < suffix_first
        data = memoryview(text_bytes(texts)[1])
        output = []
        for k, (a, b, c, d) in enumerate(zip(start.tolist(), one.tolist(), two.tolist(), end.tolist())):
            if plain[k]:
                output.append(bytes(data[a:d]))
            elif swapped[k]:
                output.append(b"".join([suffix, data[c:d], prefix, data[a:b], middle, data[b:c]]))
            else:
                output.append(b"".join([prefix, data[a:b], suffix, data[c:d], middle, data[b:c]]))
        return {
            "n_units": count, "output": pa.array(output, pa.large_binary()).cast(pa.large_string()),
            "form": np.where(plain, "plain", np.where(swapped, "spm", "psm")).tolist(),
            "prefix_chars": pa.array(n_prefix, mask=plain), "middle_chars": pa.array(n_middle, mask=plain),
        }

    return map_texts(docs.withColumn(drawn, draws(seed, id, 4)), text, FILLED, rearrange, keep_text).drop(drawn)


def restored_text(output: str = "output", form: str = "form", markers: tuple[str, str, str] = MARKERS) -> Column:
    """The text as it was, put together from a rearranged one."""
    parts = F.split(output, "|".join(rf"\Q{m}\E" for m in markers))
    first, second = F.get(parts, F.lit(1)), F.get(parts, F.lit(2))
    return (
        F.when(F.col(form) == "psm", F.concat(first, F.get(parts, F.lit(3)), second))
        .when(F.col(form) == "spm", F.concat(second, F.get(parts, F.lit(3)), first))
        .otherwise(F.col(output))
    )


def document_middles(spark: SparkSession, tables: str) -> DataFrame:
    """How every document is rearranged, with digests of the result and of the text rebuilt from it."""
    filled = fill_in_middle(read(spark, tables, "documents").select("doc_id", "text"), keep_text=False)
    return filled.select(
        "doc_id", F.col("n_units").alias("n"), "form", "prefix_chars", "middle_chars",
        F.sha2("output", 256).alias("output_sha256"), F.sha2(restored_text(), 256).alias("restored_sha256"))
