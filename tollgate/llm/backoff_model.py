"""Score texts with smoothed n-grams that are learned from the corpus itself.

The model is a weighted automaton.  A state is the longest run of words just
read, up to one less than the model's order, that the training texts have.  It
has an arc for each word seen after it, and a failure arc to the state without
the run's first word; the last failure arc leads to the root, which knows every
word.  One walk over a text adds up the weights, so the sum is the log10
probability of the text, its end included.

The whole automaton grows with the corpus and is never in one place: each block
of documents asks the corpus for the counts of its own n-grams, and weighs the
part of the automaton that its texts can reach.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tollgate.llm import wordhash as wh
from tollgate.llm.blocks import by_bucket, column, layout, pack, pack_sorted, unpack, unpack_sorted
from tollgate.llm.tables import read, unused_name, with_columns

SCORES = T.StructType([
    T.StructField("n_tokens", T.LongType()),
    T.StructField("n_known", T.LongType()),
    T.StructField("train_tokens", T.LongType()),
    T.StructField("base_score", T.DoubleType()),
    T.StructField("score", T.DoubleType()),
])
_END = np.uint64(0xE0F)
_WORD_BYTES, _RUN_BYTES = 6, 5  # of the hashes of single and of several tokens that are compared inside a bucket
_FLUSH = 1 << 20  # different words that a task collects before it passes them on


class BackoffAutomaton:
    """The arcs along some tokens; weights are log10 probabilities.

    ``arcs[n][i]`` is the weight of token i after the n tokens before it, NaN
    if the training texts lack that run.  ``failures[n][i]`` is the weight for
    giving up the state of the n tokens before token i for the next shorter one.
    """

    def __init__(self, root: np.ndarray, runs: list[tuple[np.ndarray, np.ndarray]], strength: float):
        """root: each token's chance on its own; runs: for 1, 2, ... tokens before it, how often the training texts have the run with and without the token.

        The chance of a word after a state is its count there plus
        ``strength`` times its chance after the next shorter state, over the
        state's count plus ``strength``.  These chances add up to one.
        """
        chance = root
        self.arcs, self.failures = [np.log10(root)], [np.zeros(len(root))]
        for together, before in runs:
            chance = (together + strength * chance) / (before + strength)
            self.arcs.append(np.where(together > 0, np.log10(chance), np.nan))
            self.failures.append(np.log10(strength / (before + strength)))

    def walk(self, start: int, stop: int) -> float:
        """The log10 probability of the tokens of one text, which begins after an end."""
        arcs = [a[start:stop].tolist() for a in self.arcs]
        failures = [f[start:stop].tolist() for f in self.failures]
        longest = len(arcs) - 1
        total, state = 0.0, min(1, longest)  # the state is known by its length: it ends at the token before
        for i in range(stop - start):
            weight = arcs[state][i]
            while weight != weight:
                total += failures[state][i]
                state -= 1
                weight = arcs[state][i]
            total += weight
            if state < longest:
                state += 1
        return total


def _tokens(texts: pa.ChunkedArray | pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The hashes of all tokens, with an end after each text, and how many each text has."""
    words = wh.words(texts, wh.UNSPACED, fold=True)
    counts = words.counts()
    return np.insert(words.hashes, np.cumsum(counts), _END), counts + 1


def _width(length: int) -> int:
    return _WORD_BYTES if length == 1 else _RUN_BYTES


def _runs(tokens: np.ndarray, counts: np.ndarray, order: int, bits: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For runs of 1, 2, ... tokens: where they end, and their hashes; a run may begin with the end before its text."""
    unused = [np.uint64((1 << max(0, 64 - 8 * _width(n) - bits)) - 1) for n in range(order + 1)]
    yield np.arange(len(tokens)), tokens & ~unused[1]
    place = np.arange(len(tokens)) - np.repeat(np.cumsum(counts) - counts, counts)
    history = np.concatenate([[_END], tokens])
    for n in range(2, order + 1):
        at = np.flatnonzero(place >= n - 2)
        yield at, wh.window_hashes(history, n)[at - (n - 2)] & ~unused[n]


def _training_size(docs: DataFrame, text: str, trained: str, bits: int) -> tuple[int, int]:
    """How many tokens the training documents have, and how many different ones."""

    def distinct(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def found() -> pa.RecordBatch:
            rows = [(b, pack_sorted(known[at]), total if k == 0 else 0) for k, (b, at) in enumerate(by_bucket(known, bits))]
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), (pa.int64(), pa.binary(), pa.int64()))], ["bucket", "hashes", "tokens"])

        known, total = np.zeros(0, np.uint64), 0
        for batch in batches:
            for part in wh.slices(batch, text):
                tokens, _ = _tokens(part.column(text))
                known, total = np.union1d(known, tokens), total + len(tokens)
                if len(known) >= _FLUSH:
                    yield found()
                    known, total = known[:0], 0
        if total:
            yield found()

    def count(table: pa.Table) -> pa.Table:
        known = np.unique(np.concatenate([unpack_sorted(x, np.uint64) for x in column(table, "hashes")]))
        return pa.table({"tokens": [sum(column(table, "tokens"))], "words": [len(known)]})

    found = docs.where(trained).select(text).mapInArrow(distinct, "bucket long, hashes binary, tokens long")
    total = found.groupBy("bucket").applyInArrow(count, "tokens long, words long").agg(F.sum("tokens"), F.sum("words")).first()
    return total[0] or 0, total[1] or 0


def score_texts(docs: DataFrame, trained: str, *, text: str = "text", order: int = 3, strength: float = 300.0, block_bytes: int = 4 << 20) -> DataFrame:
    """Add the columns of ``SCORES``; they replace columns of the same name.

    ``trained`` names a boolean column: the model learns from the documents
    where it is true (not null) and scores all.  Tokens are runs of characters
    other than blanks and the controls from tab to carriage return, with A-Z
    read as a-z, and one end for each text.  ``n_known`` counts the tokens that
    the training documents have, ``base_score`` is the score without states,
    from single tokens alone.  ``order`` is the length of the longest n-grams.

    Null and empty texts consist of their end.  Where nothing is trained, every
    token is unknown.  Rows that repeat count each.  A task holds one block of
    documents and its share of the automaton.  Inside a bucket, single tokens
    are told apart by 48 bits and longer n-grams by 40: about one unseen n-gram
    in 100,000 is taken for a seen one, and next to no token.
    """
    total = docs.agg(F.sum(F.octet_length(text))).first()[0] or 0
    n_blocks, bits = layout(total, block_bytes)
    n, v = _training_size(docs, text, trained, bits)
    own = unused_name(docs, "_block")
    blocks = docs.withColumn(own, F.pmod(F.xxhash64(*docs.columns), F.lit(n_blocks)))
    schema = with_columns(docs.schema, SCORES)

    def messages(known: np.ndarray, length: int) -> Iterator[tuple[int, slice]]:
        """Buckets hold runs of one length each."""
        for bucket, at in by_bucket(known, bits):
            yield bucket * order + length - 1, at

    def ask(table: pa.Table) -> pa.Table:
        tokens, counts = _tokens(table.column(text))
        learned = np.repeat(table.column(trained).fill_null(False).to_numpy().astype(bool), counts)
        block = table.column(own)[0].as_py()
        rows = []
        for length, (ends, hashes) in enumerate(_runs(tokens, counts, order, bits), 1):
            known, which = np.unique(hashes, return_inverse=True)
            seen = np.bincount(which[learned[ends]], minlength=len(known)).astype(np.uint32)
            sent = known << np.uint64(bits) >> np.uint64(64 - 8 * _width(length))
            rows += [(bucket, block, pack_sorted(sent[at], _width(length)), pack(seen[at])) for bucket, at in messages(known, length)]
        return pa.table([pa.array(c, t) for c, t in zip(zip(*rows), (pa.int64(), pa.int64(), pa.binary(), pa.binary()))], ["bucket", "block", "hashes", "seen"])

    def answer(table: pa.Table) -> pa.Table:
        """For each block, how often the training documents have each of its runs."""
        size = _width(table.column("bucket")[0].as_py() % order + 1)
        hashes = [unpack_sorted(x, np.uint64, size) for x in column(table, "hashes")]
        every, seen = np.concatenate(hashes), np.concatenate([unpack(x, np.uint32) for x in column(table, "seen")])
        sort = np.argsort(every, kind="stable")
        starts = np.flatnonzero(np.concatenate([[True], every[sort[1:]] != every[sort[:-1]]]))
        sums = np.add.reduceat(seen[sort].astype(np.uint64), starts)
        totals = np.empty(len(every), np.uint64)
        totals[sort] = np.repeat(sums, np.diff(np.append(starts, len(every))))
        parts = np.split(totals, np.cumsum([len(h) for h in hashes])[:-1])
        return table.select(["block", "bucket"]).append_column("totals", pa.array([pack(p) for p in parts], pa.binary()))

    def finish(table: pa.Table, answers: pa.Table) -> pa.Table:
        tokens, counts = _tokens(table.column(text))
        answered = dict(zip(column(answers, "bucket"), column(answers, "totals")))
        seen = []  # for runs of 1, 2, ... tokens, how often the training documents have the one that ends at each token
        for length, (ends, hashes) in enumerate(_runs(tokens, counts, order, bits), 1):
            known, which = np.unique(hashes, return_inverse=True)
            totals = np.zeros(len(known), np.int64)
            for bucket, at in messages(known, length):
                totals[at] = unpack(answered[bucket], np.uint64).astype(np.int64)
            seen.append(np.zeros(len(tokens), np.int64))
            seen[-1][ends] = totals[which]
        root = (seen[0] + 0.5) / (n + 0.5 * (v + 1))
        stops = np.cumsum(counts)
        first = seen[0][stops[0] - 1] if len(stops) else 0  # every text begins after an end
        before = [np.concatenate([[first], s[:-1]]) for s in seen[:-1]]
        automaton = BackoffAutomaton(root, list(zip(seen[1:], before)), strength)
        rows = np.repeat(np.arange(table.num_rows), counts)
        new = {
            "n_tokens": counts, "n_known": np.bincount(rows, seen[0] > 0, table.num_rows).astype(np.int64),
            "train_tokens": np.full(table.num_rows, n), "base_score": np.bincount(rows, np.log10(root), table.num_rows),
            "score": [automaton.walk(a, b) for a, b in zip((stops - counts).tolist(), stops.tolist())],
        }
        return pa.table({name: new[name] if name in new else table.column(name) for name in schema.names})

    asked = blocks.groupBy(own).applyInArrow(ask, "bucket long, block long, hashes binary, seen binary")
    answers = asked.groupBy("bucket").applyInArrow(answer, "block long, bucket long, totals binary")
    return blocks.groupBy(own).cogroup(answers.groupBy("block")).applyInArrow(finish, schema)


def document_scores(spark: SparkSession, tables: str) -> DataFrame:
    """Score all documents with a model that has not seen a fifth of them."""
    held_out = F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).cast("binary")) % 5 == 1
    docs = read(spark, tables, "documents").select("doc_id", "text", held_out.alias("held_out"), (~held_out).alias("trained"))
    return score_texts(docs, "trained").select("doc_id", "held_out", *SCORES.names)
