"""The whole pipeline on a few documents.  The personal data in them is made up for the test."""

from __future__ import annotations

import random

import corpus_pipeline
from tollgate.llm.pieces import decode_texts, default_vocabulary


def test_stages_take_effect(spark, tmp_out):
    rnd = random.Random(1)
    say = lambda n: " ".join(f"w{rnd.randrange(9999)}" for _ in range(n))
    one, item = say(90), say(20)
    docs = [(1, one), (2, one), (3, one + " end"), (4, "short"), (5, f"{say(60)} {item}"), (6, say(70) + " mail a.b@c.de"), (7, None), (8, say(500)), (9, say(80) + " " + "0" * 5000 + ".1.1.1")]
    spark.createDataFrame([(i, t, "en", "s", len(t or "")) for i, t in docs], "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{tmp_out}/documents.parquet")
    spark.createDataFrame([(0, item)], "item_id long, text string").write.parquet(f"{tmp_out}/benchmark.parquet")
    rows = {r.doc_id: r for r in decode_texts(corpus_pipeline.run(spark, tmp_out), default_vocabulary()).collect()}
    assert sorted(rows) == [1, 6, 8, 9]
    assert rows[6].text.endswith(" mail [EMAIL]") and rows[6].n_chars == len(rows[6].text)
    assert rows[9].text.endswith(" [IP]")
    assert all(r.decoded == r.text and r.n_tokens == len(r.token_ids) > 0 for r in rows.values())
