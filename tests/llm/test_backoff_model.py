"""The distributed model against one that is counted in plain Python."""

from __future__ import annotations

import math
import random
import re
import zlib
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tollgate.llm.backoff_model import document_scores, score_texts

STRENGTH = 5.0


def tokens(text):
    return [*re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")), None]


def plain_score(text, counts, root, order):
    """Log10 probability by the recursive formula; an end stands before every text."""

    def chance(word, before):
        if not before:
            return root(word)
        shorter = chance(word, before[1:])
        return (counts[*before, word] + STRENGTH * shorter) / (counts[before] + STRENGTH) if counts[before] else shorter

    read = (None, *tokens(text))
    return sum(math.log10(chance(read[i], read[max(0, i - order + 1) : i])) for i in range(1, len(read)))


@pytest.mark.parametrize("block_bytes, order", [(700, 2), (700, 4), (4 << 20, 1), (4 << 20, 3)])
def test_scores_match_a_plain_model(spark, block_bytes, order):
    rnd = random.Random(8)
    texts = [None, "", " ", "É é A a", "new words only"] + [" ".join(rnd.choices(["the", "The", "of", "a", "cat", f"w{i}"], k=rnd.randrange(30))) for i in range(80)]
    docs = [(i, t, i % 5 != 1, "own") for i, t in enumerate(texts)]
    one, counts = Counter(), Counter()
    for _, t, trained, _ in docs:
        if trained:
            one.update(tokens(t))
            read = (None, *tokens(t))
            counts.update(read[i : i + k] for k in range(2, order + 1) for i in range(len(read) - k + 1))
    counts.update({(w,): c for w, c in one.items()})
    n, v = one.total(), len(one)
    root = lambda w: (one[w] + 0.5) / (n + 0.5 * (v + 1))
    df = spark.createDataFrame(docs, "id int, text string, trained boolean, _block string").repartition(3)
    rows = score_texts(df, "trained", order=order, strength=STRENGTH, block_bytes=block_bytes).collect()
    assert len(rows) == len(docs)
    for r in rows:
        t = tokens(texts[r.id])
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(t), sum(one[w] > 0 for w in t), n)
        assert r.base_score == pytest.approx(sum(math.log10(root(w)) for w in t))
        assert r.score == pytest.approx(plain_score(texts[r.id], counts, root, order))
        assert r._block == "own"
    untrained = score_texts(df.limit(3).withColumn("trained", F.lit(False)), "trained").collect()
    assert all(r.n_known == r.train_tokens == 0 for r in untrained)
    assert score_texts(df.limit(0), "trained").count() == 0


def test_report_of_a_folder(spark, tmp_out):
    docs = [(i, f"The w{i % 4} end" if i else None) for i in range(20)]
    spark.createDataFrame(docs, "doc_id long, text string").write.parquet(f"{tmp_out}/documents.parquet")
    held_out = {i: zlib.crc32(str(i).encode()) % 5 == 1 for i, _ in docs}
    counts = Counter(w for i, t in docs if not held_out[i] for w in tokens(t))
    n, v = counts.total(), len(counts)
    for r in document_scores(spark, tmp_out).collect():
        words = tokens(docs[r.doc_id][1])
        assert (r.held_out, r.n_tokens, r.n_known, r.train_tokens) == (held_out[r.doc_id], len(words), sum(counts[w] > 0 for w in words), n)
        assert r.base_score == pytest.approx(sum(math.log10((counts[w] + 0.5) / (n + 0.5 * (v + 1))) for w in words))
