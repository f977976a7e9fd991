"""Signatures against true similarities, and classes against a comparison of all pairs."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest

from tollgate.llm.near_duplicates import connected, dart_signatures, near_duplicates, remove_near_duplicates


def test_agreement_estimates_weighted_similarity():
    rng = np.random.default_rng(1)
    elements = rng.integers(1, 1 << 62, 300, np.uint64)
    one, other = rng.exponential(3, 300), rng.exponential(3, 300)
    other[:200] = one[:200]
    k = 4000
    times = dart_signatures(np.repeat([0, 1], 300), np.concatenate([elements, elements]), np.concatenate([one, other]), 3, k)
    want = np.minimum(one, other).sum() / np.maximum(one, other).sum()
    assert np.isinf(times[2]).all() and np.isfinite(times[:2]).all()
    assert (times[0] == times[1]).mean() == pytest.approx(want, abs=0.03)


def similar(a, b):
    a, b = (re.findall("[^\\W_]+", (t or "").lower()) for t in (a, b))
    a, b = ({tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))} for w in (a, b) if w) if a and b else ({1}, {2})
    return len(a & b) / len(a | b) >= 0.8


def test_classes_match_a_comparison_of_all_pairs(spark):
    rnd = random.Random(9)
    say = lambda n: [f"w{rnd.randrange(3000)}" for _ in range(n)]
    texts = [None, "", "", "?!", "one", "One!", "a b c", "a b d", *[" ".join(say(120)) for _ in range(20)]]
    for size in (2, 3, 40):  # edited copies of one text, which itself comes first or not at all
        base = say(200)
        for _ in range(size):
            edited = list(base)
            for _ in range(3):
                edited[rnd.randrange(200)] = "x"
            texts.append(" ".join(edited))
        texts += [texts[-1]] * size
    rnd.shuffle(texts)
    rows = [(i * 3, t, "own") for i, t in enumerate(texts)]
    df = spark.createDataFrame(rows, "doc_id long, text string, keys string").repartition(4)
    label = {i: i for i, _, _ in rows}
    for i, a, _ in rows:
        for j, b, _ in rows:
            if i < j and label[i] != label[j] and similar(a, b):
                low, high = sorted((label[i], label[j]))
                label = {k: low if v == high else v for k, v in label.items()}
    assert {r.doc_id: r.class_id for r in near_duplicates(df).collect()} == label
    left = remove_near_duplicates(df)
    assert left.columns == df.columns and sorted(r.doc_id for r in left.collect()) == sorted(set(label.values()))


@pytest.mark.parametrize("by_count", [False, True])
def test_near_copies_inside_a_common_template(spark, by_count):
    """All texts share a template that makes them 0.75 similar; every other one has a near copy."""
    rnd = random.Random(4)
    say = lambda n: [f"w{rnd.randrange(10**9)}" for _ in range(n)]
    template, texts, want = say(260), [], {}
    for i in range(0, 600, 2):
        own = say(40)
        copy = own[:11] + say(29)
        texts += [" ".join(template + own), " ".join(template + copy)]
        want |= {i: i, i + 1: i}
    assert similar(texts[0], texts[1]) and not similar(texts[0], texts[2])
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(4)
    assert {r.doc_id: r.class_id for r in near_duplicates(df, by_count=by_count).collect()} == want


def test_chains_and_no_documents(spark):
    chain = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(100, 90)], "a long, b long")
    assert {r.id: r.label for r in connected(chain).collect()} == {**dict.fromkeys(range(41), 0), 90: 90, 100: 90}
    assert near_duplicates(spark.createDataFrame([], "doc_id long, text string")).count() == 0
