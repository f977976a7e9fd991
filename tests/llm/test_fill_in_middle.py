"""Rearranged texts against a plain version, and back again."""

from __future__ import annotations

import hashlib
import random
import re

import numpy as np
import pytest

from tollgate.llm.fill_in_middle import CharacterIndex, document_middles, fill_in_middle, restored_text

TOKEN = re.compile(r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+")


def plain(id, text, seed=42, percent=50, unit="tokens"):
    text = text or ""
    units = TOKEN.findall(text) if unit == "tokens" else list(text)
    digest = hashlib.sha256(f"{seed}:{'' if id is None else id}".encode()).hexdigest()
    h1, h2, h3, h4 = (int(digest[8 * k : 8 * k + 8], 16) for k in range(4))
    if not text or re.search("<[PSM]>", text) or h3 % 100 >= percent:
        return len(units), "plain", text, None, None
    one, two = sorted((h1 % (len(units) + 1), h2 % (len(units) + 1)))
    a, b, c = "".join(units[:one]), "".join(units[one:two]), "".join(units[two:])
    if h4 % 100 < 80:
        return len(units), "spm", f"<S>{c}<P>{a}<M>{b}", len(a), len(b)
    return len(units), "psm", f"<P>{a}<S>{c}<M>{b}", len(a), len(b)


def sample():
    rnd = random.Random(8)
    signs = ["a", "é", "漢", "𝄞", " ", "\n", "\t", "\x0b", "\xa0", "<", ">", "P"]
    texts = [None, "", " ", "a", " \n", "é", "x <M> y", "one two " * 9000, "𝄞" * 5000, "ends with blanks \n "]
    return texts + ["".join(rnd.choice(signs) for _ in range(rnd.randrange(40))) for _ in range(300)]


@pytest.mark.parametrize("unit", ["tokens", "characters"])
def test_matches_a_plain_version(spark, unit):
    texts = sample()
    df = spark.createDataFrame([(i, t, "x", "y") for i, t in enumerate(texts)], "doc_id int, text string, draws string, form string")
    filled = fill_in_middle(df, percent=90, unit=unit).withColumn("restored", restored_text())
    assert filled.columns == ["doc_id", "text", "draws", "n_units", "form", "output", "prefix_chars", "middle_chars", "restored"]
    rows = filled.collect()
    assert len(rows) == len(texts)
    for r in rows:
        assert (r.n_units, r.form, r.output, r.prefix_chars, r.middle_chars) == plain(r.doc_id, r.text, percent=90, unit=unit)
        assert r.restored == (r.text or "")
    assert {r.form for r in rows} == {"plain", "spm", "psm"}


def test_null_ids_and_no_rows(spark):
    df = spark.createDataFrame([(None, "a b c d"), (None, "a b c d"), (1, None)], "doc_id long, text string")
    rows = fill_in_middle(df, percent=100).collect()
    assert [tuple(r)[2:] for r in rows] == [plain(r.doc_id, r.text, percent=100) for r in rows]
    assert fill_in_middle(df.limit(0)).count() == 0


def test_characters_and_bytes_convert_both_ways():
    text = "aé漢b𝄞\n" * 50 + "plain" * 100
    index = CharacterIndex.of(np.frombuffer(text.encode(), np.uint8))
    starts = np.cumsum([0] + [len(c.encode()) for c in text])
    assert (index.characters(starts) == np.arange(len(text) + 1)).all()
    assert (index.bytes(np.arange(len(text) + 1)) == starts).all()
    assert len(CharacterIndex.of(np.frombuffer(b"plain" * 100, np.uint8)).first_bytes) == 0


def test_registered_table(spark, tmp_out):
    texts = sample()
    spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").write.parquet(f"{tmp_out}/documents.parquet")
    digest = lambda text: hashlib.sha256((text or "").encode()).hexdigest()
    rows = {r.doc_id: r for r in document_middles(spark, tmp_out).collect()}
    for i, text in enumerate(texts):
        n, form, output, prefix, middle = plain(i, text)
        r = rows[i]
        assert (r.n, r.form, r.prefix_chars, r.middle_chars, r.output_sha256, r.restored_sha256) == (n, form, prefix, middle, digest(output), digest(text))
