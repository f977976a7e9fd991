"""Shards of equal bytes: nothing lost, sizes even, slots gapless."""

from __future__ import annotations

import random
from collections import Counter, defaultdict

from tollgate.llm.histogram import shard_by_size


def check(rows, docs, shards, slack):
    assert Counter((r.doc_id, r.text) for r in rows) == Counter(docs)
    slots, sizes = defaultdict(list), Counter()
    for r in rows:
        assert r.size == len((r.text or "").encode()) + 8
        slots[r.shard].append(r.slot)
        sizes[r.shard] += r.size
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    mean = sum(sizes.values()) / shards
    assert all(abs(sizes[s] - mean) <= slack for s in range(shards))


def test_shards_are_even_with_a_large_group_of_copies(spark):
    rnd = random.Random(3)
    texts = ["copy " * 20] * 500 + ["é" * rnd.randrange(200) for _ in range(1000)] + [None, ""]
    docs = list(enumerate(texts))
    df = spark.createDataFrame([(*d, "x") for d in docs], "doc_id long, text string, shard string").repartition(5)
    check(shard_by_size(df, 7).collect(), docs, 7, 900)
    check(shard_by_size(df, 3, cell_bytes=10_000).collect(), docs, 3, 900)


def test_few_repeated_and_no_rows(spark):
    docs = [(1, "a"), (1, "a"), (None, None)]
    df = spark.createDataFrame(docs, "doc_id long, text string")
    check(shard_by_size(df, 24).collect(), docs, 24, 30)
    assert shard_by_size(df.limit(0), 24).count() == 0
