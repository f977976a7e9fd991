"""Removal of repeated passages against a plain search."""

from __future__ import annotations

import hashlib
import random
import re

import numpy as np
import pytest

from tollgate.llm.repeated_spans import block_bounds, document_repeats, remove_repeated_spans


def expected(docs):
    words = {i: re.findall(r"[^\x20\x09-\x0D]+", t or "") for i, t in docs}
    first = {}
    for i in sorted(words, key=lambda i: (i is None, i)):
        for k in range(len(words[i]) - 12):
            first.setdefault(tuple(words[i][k : k + 13]), i)
    out = {}
    for i, w in words.items():
        gone = {k + j for k in range(len(w) - 12) if first[tuple(w[k : k + 13])] != i for j in range(13)}
        out[i] = (len(w), len(gone), " ".join(x for k, x in enumerate(w) if k not in gone))
    return out


@pytest.mark.parametrize("block_bytes", [1500, 8 << 20])
def test_removal_matches_a_plain_search(spark, block_bytes):
    rnd = random.Random(6)
    say = lambda n: [rnd.choice("abcdefghé") * rnd.randrange(1, 4) for _ in range(n)]
    shared = [say(n) for n in (12, 13, 30, 60)]
    docs = [(None, " ".join(shared[3])), (-5, None), (0, ""), (1, " \n "), (2, "x " * 40), (3, "x " * 30)]
    for i in range(10, 80):
        parts = [p for _ in range(rnd.randrange(4)) for p in (say(rnd.randrange(15)), rnd.choice(shared))]
        docs.append((i, rnd.choice([" ", "\n", "\t "]).join(w for p in parts for w in p)))
    rnd.shuffle(docs)
    df = spark.createDataFrame([(*d, "own") for d in docs], "doc_id long, text string, _block string").repartition(4)
    rows = remove_repeated_spans(df, block_bytes=block_bytes).collect()
    assert len(rows) == len(docs)
    want = expected(docs)
    for r in rows:
        assert (r.n_words, r.n_removed, r.kept_text) == want[r.doc_id]
        assert r._block == "own"
        assert sum(s.end - s.start for s in r.removed_spans) == r.n_removed


def test_no_documents(spark):
    assert remove_repeated_spans(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_blocks_have_similar_sizes(spark):
    """Also where a coarse part holds many blocks, and ids are anything but even."""
    rnd = random.Random(2)
    sizes = {int(rnd.random() ** 9 * 10**12) + i: rnd.randrange(1, 100) for i in range(5000)}
    bounds = block_bounds(spark.createDataFrame(list(sizes.items()), "key long, size long"), 100, ranges=7)
    found = np.bincount(np.searchsorted(bounds, list(sizes), "right"), list(sizes.values()))
    assert 90 <= len(found) <= 110 and found.max() < 1.5 * sum(sizes.values()) / 100


def test_report_of_a_folder(spark, tmp_out):
    passage = " ".join(f"p{i}" for i in range(20))
    docs = [(1, f"a {passage}"), (2, f"{passage}\nb"), (3, None), (4, "É  c")]
    spark.createDataFrame(docs, "doc_id long, text string").write.parquet(f"{tmp_out}/documents.parquet")
    rows = {r.doc_id: (r.n_words, r.n_removed, r.kept_sha256) for r in document_repeats(spark, tmp_out).collect()}
    assert rows == {i: (n, gone, hashlib.sha256(kept.encode()).hexdigest()) for i, (n, gone, kept) in expected(docs).items()}
