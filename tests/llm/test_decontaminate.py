"""Benchmark passages in documents against a word-by-word search."""

from __future__ import annotations

import random
import re

import pytest
from pyspark.sql import functions as F

from tollgate.llm.decontaminate import mark_passages, remove_contaminated

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def expected(docs, items):
    out = []
    for text in docs:
        w = words(text)
        hit, found = set(), set()
        for name, item in items:
            v = words(item)
            n = min(13, len(v))
            for passage in {tuple(v[i : i + n]) for i in range(len(v) - n + 1)} if n else ():
                for i in range(len(w) - n + 1):
                    if tuple(w[i : i + n]) == passage:
                        hit.update(range(i, i + n))
                        if name is not None:
                            found.add(str(name))
        out.append((len(w), len(hit), sorted(found)))
    return out


def made_up():
    rnd = random.Random(5)
    some = [f"w{i}" for i in range(40)] + ["É", "the", "of"]
    say = lambda n: " ".join(rnd.choices(some, k=n))
    items = [(i, say(rnd.choice([1, 4, 12, 13, 14, 40]))) for i in range(30)]
    items += [(7, items[7][1]), (None, say(20)), (90, None), (91, "?!"), (92, items[3][1])]
    docs = [None, "", "...", "the", say(3000)]
    for k in range(60):
        item = items[k % 33][1] or ""
        part = item.split()[rnd.randrange(3) :]
        docs.append(f"{say(rnd.randrange(30))}, {' '.join(part).upper() if k % 2 else '-'.join(part)} {say(rnd.randrange(30))}")
    return docs + docs[5:8], items


@pytest.mark.parametrize("most_broadcast", [8 << 20, 900])
def test_hits_match_a_plain_search(spark, most_broadcast):
    texts, items = made_up()
    docs = spark.createDataFrame([(i, t, "own") for i, t in enumerate(texts)], "id int, text string, n_hit string").repartition(3)
    bench = spark.createDataFrame(items, "item_id long, text string")
    got = {r.id: r for r in mark_passages(docs, bench, most_broadcast=most_broadcast).collect()}
    for i, (n, hit, found) in enumerate(expected(texts, items)):
        assert (got[i].n_words, got[i].n_hit, got[i].item_ids) == (n, hit, found), texts[i]
        assert sum(s.end - s.start for s in got[i].hit_spans) == hit
        assert got[i].text == texts[i]


def test_empty_tables_and_removal(spark):
    docs = spark.createDataFrame([(1, " ".join(f"a{i}" for i in range(30)), 5), (2, "b " * 400, 6), (3, None, None)], "doc_id long, text string, n_words int")
    none = spark.createDataFrame([], "item_id long, text string")
    assert mark_passages(docs, none).agg(F.sum("n_hit")).first()[0] == 0
    assert mark_passages(docs.limit(0), none).count() == 0
    bench = spark.createDataFrame([(1, " ".join(f"A{i}" for i in range(5, 20)))], "item_id long, text string")
    assert mark_passages(docs.limit(0), bench, most_broadcast=0).count() == 0
    left = remove_contaminated(docs, bench)
    assert left.columns == docs.columns
    assert sorted((r.doc_id, r.n_words) for r in left.collect()) == [(2, 6), (3, None)]
