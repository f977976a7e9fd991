"""Importance weights and draws against a plain version."""

from __future__ import annotations

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import pyarrow as pa
import pytest

from tollgate.llm.importance import document_importance, draw_highest, features, importance_weights

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def buckets_of(text, longest, buckets):
    words = WORD.findall((text or "").translate(LOWER))
    runs = [" ".join(words[i : i + n]) for n in range(1, longest + 1) for i in range(len(words) - n + 1)]
    return len(words), [zlib.crc32(run.encode()) % buckets for run in runs]


def plain(docs, target, longest=1, buckets=10_000, percent=10, least_words=20):
    """(n_words, n_features, weight, score, rank) by id; ids are unique."""
    corpus, wanted = (Counter(b for text in texts for b in buckets_of(text, longest, buckets)[1]) for texts in ([t for _, t in docs], target))
    have, want = sum(corpus.values()), sum(wanted.values())
    gain = lambda b: math.floor(1000 * math.log((wanted[b] + 1) * (have + buckets) / ((corpus[b] + 1) * (want + buckets))))
    out = {}
    for i, text in docs:
        n_words, found = buckets_of(text, longest, buckets)
        h = int(hashlib.sha256(f"2024:{i}".encode()).hexdigest()[:8], 16)
        weight = sum(map(gain, found))
        out[i] = [n_words, len(found), weight, weight + math.floor(-1000 * math.log(-math.log((h + .5) / 4294967296))), None]
    able = sorted((i for i in out if out[i][0] >= least_words), key=lambda i: (-out[i][3], i))
    for rank, i in enumerate(able[: percent * len(able) // 100]):
        out[i][4] = rank + 1
    return {i: tuple(x) for i, x in out.items()}


def sample():
    rnd = random.Random(6)
    say = lambda words, n: rnd.choice([" ", ", ", "\n"]).join(rnd.choice(words) for _ in range(n))
    common, rare = [f"w{i}" for i in range(50)] + ["Été", "A", "漢字"], [f"x{i}" for i in range(9)]
    texts = [None, "", " .!", "one", "ONE É", "word " * 5000] + [say(common + rare * (i % 9), rnd.randrange(60)) for i in range(400)]
    return list(enumerate(texts)), [say(common[:5] + rare, 30) for _ in range(20)] + [None]


@pytest.mark.parametrize("longest, buckets", [(1, 10_000), (3, 97)])
def test_matches_a_plain_version(spark, longest, buckets):
    docs, target = sample()
    df = spark.createDataFrame([(i, t, "x", "y") for i, t in docs], "doc_id long, text string, draw string, rank string").repartition(7)
    wanted = spark.createDataFrame([(t,) for t in target], "text string")
    weighed = importance_weights(df, wanted, longest=longest, buckets=buckets)
    got = draw_highest(weighed, percent=30)
    assert got.columns == ["doc_id", "draw", "n_words", "n_features", "weight", "score", "rank"]
    rows = got.collect()
    assert {r.doc_id: tuple(r)[2:] for r in rows} == plain(docs, target, longest, buckets, 30) and len(rows) == len(docs)


def test_parts_of_longer_columns():
    texts = pa.array(["AÉx" * 3, "BÖy漢 b", "C漢z"])
    (found, edges), = features(texts.slice(1), 1, 1 << 32)
    assert found.tolist() == [zlib.crc32(word.encode()) for word in ("bÖy漢", "b", "c漢z")] and edges.tolist() == [0, 2, 3]


def test_ties_nulls_and_no_rows(spark):
    df = spark.createDataFrame([(None, 30, 5), (2, 30, 5), (1, 30, 5), (1, 30, 5), (3, 30, 9), (4, 1, 99)], "doc_id long, n_words long, score long")
    ranks = {(r["rank"], r.doc_id) for r in draw_highest(df, percent=80).collect()}
    assert ranks == {(1, 3), (2, 1), (3, 1), (4, 2), (None, None), (None, 4)}
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert draw_highest(importance_weights(empty, empty)).count() == 0


def test_registered_table(spark, tmp_out):
    docs, target = sample()
    spark.createDataFrame(docs, "doc_id long, text string").write.parquet(f"{tmp_out}/documents.parquet")
    spark.createDataFrame(list(enumerate(target)), "item_id long, text string").write.parquet(f"{tmp_out}/benchmark.parquet")
    assert {r.doc_id: tuple(r)[1:] for r in document_importance(spark, tmp_out).collect()} == {i: x[1:] for i, x in plain(docs, target).items()}
