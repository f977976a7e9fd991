"""Measurements of the rule ledger against a plain count."""

from __future__ import annotations

import random
import re

from tollgate.llm.quality_rules import RULES, keep_prose, passes, rule_effects, rule_ledger


def measure(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    covered = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(3)}
    lines = [x for x in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(covered)


def test_measures_match_a_plain_count(spark):
    rnd = random.Random(4)
    texts = [None, "", " \n\n ", "a", "a b c", "a b c a b c", "a a a a", "x\x0by\x0cz\xa0w", "𝄞 é# <|>", "l\nl\n l\n\nl", "WORDS " * 60, "one two three " * 200]
    texts += ["".join(rnd.choice(["a", "b", "c", "É"]) + rnd.choice([" ", "  ", "\n", "\t", "&"]) for _ in range(rnd.randrange(80))) for _ in range(150)]
    df = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "id int, text string, n_words string")
    ledger = rule_ledger(df).cache()
    assert ledger.count() == len(texts)
    for r in ledger.collect():
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == measure(texts[r.id]), texts[r.id]
        assert bool(r.failures & 1) == (r.n_words < 50)
    effects = {r.rule: r for r in rule_effects(ledger, "prose").collect()}
    assert set(effects) == set(RULES)
    assert effects["few_words"].n_failed == sum(measure(t)[0] < 50 for t in texts)
    assert effects["few_words"].n_failed_alone == ledger.where("failures = 1").count()
    kept = keep_prose(df)
    assert kept.columns == df.columns and kept.count() == ledger.where(passes("prose")).count()
    assert rule_ledger(df.limit(0)).count() == 0
    ledger.unpersist()


def test_long_texts_repeat_no_windows_by_chance(spark):
    """The hashes of "w30397979 a b" and "w32224927 a b" differ in their lowest 17 bits only."""
    text = " ".join(["w30397979 a b", *(f"x{i}" for i in range(70_000)), "w32224927 a b", "end"])
    ledger = rule_ledger(spark.createDataFrame([(text,), (text + " x7 x8 x9",)], "text string"))
    assert [r.n_repeat_words for r in ledger.orderBy("n_words").collect()] == [0, 6]
