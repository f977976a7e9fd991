"""Lines shared by many documents, against a plain version."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

from tollgate.llm.repeated_lines import document_lines, drop_common_lines

BLANKS = " \t\n\v\f\r"
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def plain(docs, chars, least):
    """(lines, dropped, text) of each document; ids are unique."""
    keys = [[line.translate(LOWER).strip(BLANKS) for line in (text or "").split("\n")] for _, text in docs]
    holders = defaultdict(set)
    for (i, _), own in zip(docs, keys):
        for key in own:
            holders[key].add(i)
    out = {}
    for (i, text), own in zip(docs, keys):
        gone = [len(k) >= chars and len(holders[k]) >= least and i != max(holders[k]) for k in own]
        out[i] = (len(own), sum(gone), "\n".join(line for line, g in zip((text or "").split("\n"), gone) if not g))
    return out


def sample(rnd):
    say = lambda n: " ".join(rnd.choice(["Ab", "é", "xyz", "\xa0", "Ö1"]) for _ in range(n))
    shared = [say(3) for _ in range(12)] + ["", "the licence text"]
    docs = [(0, None), (1, ""), (2, "\n\n"), (3, "the licence text"), (4, "\tThe LICENCE text \r\n the licence text")]
    return docs + [(i, "\n".join(rnd.choice(["", " ", "\t"]) + (rnd.choice(shared) if rnd.random() < .6 else say(4)) for _ in range(rnd.randrange(9)))) for i in range(5, 250)]


def test_matches_a_plain_version(spark):
    docs = sample(random.Random(5))
    df = spark.createDataFrame([(i, t, "x", "y") for i, t in docs], "doc_id long, text string, places string, n_lines string").repartition(5)
    got = drop_common_lines(df, least_chars=8, least_docs=3)
    assert got.columns == ["doc_id", "text", "places", "n_lines", "n_dropped"]
    rows = got.collect()
    assert {r.doc_id: (r.n_lines, r.n_dropped, r.text) for r in rows} == plain(docs, 8, 3) and len(rows) == len(docs)
    assert sum(r.n_dropped for r in rows) > 100


def test_repeated_and_null_ids(spark):
    line = "one line that is in every document"
    rows = [(None, line), (None, line + "\nown"), (1, line), (1, line), (2, line), (2, f"{line}\n{line}\nmore")]
    df = spark.createDataFrame(rows, "doc_id long, text string")
    got = sorted(((r.doc_id or 0, r.text, r.n_dropped) for r in drop_common_lines(df, least_chars=10, least_docs=6).collect()))
    assert got == [(0, "", 1), (0, "own", 1), (1, "", 1), (1, "", 1), (2, line, 0), (2, f"{line}\n{line}\nmore", 0)]
    assert {r.n_dropped for r in drop_common_lines(df, least_chars=10, least_docs=7).collect()} == {0}
    assert drop_common_lines(df.limit(0)).count() == 0


def test_registered_table(spark, tmp_out):
    line = "A notice of forty characters or more, on every page"
    docs = [(i, f"{line}{'!' * (i == 3)}\nown {i}") for i in range(7)] + [(7, None)]
    spark.createDataFrame(docs, "doc_id long, text string").write.parquet(f"{tmp_out}/documents.parquet")
    want = {(i, n, gone, hashlib.sha256(text.encode()).hexdigest()) for i, (n, gone, text) in plain(docs, 40, 5).items()}
    assert {tuple(r) for r in document_lines(spark, tmp_out).collect()} == want
