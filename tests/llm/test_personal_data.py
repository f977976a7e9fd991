"""Anchored search against whole-text regular expressions.  All personal data here is made up for the test."""

from __future__ import annotations

import hashlib
import random
import re

from tollgate.llm.personal_data import find_personal_data, mask_personal_data, personal_data_spans, spans_of

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def luhn(digits):
    total = 0
    for i, d in enumerate(reversed(digits)):
        n = int(d) * (1 + i % 2)
        total += n - 9 * (n > 9)
    return total % 10 == 0


def valid(kind, found):
    digits = re.sub(r"[^0-9]", "", found)
    return {"email": True, "ip": kind == "ip" and all(int(p) <= 255 for p in found.split(".")),
            "card": 16 <= len(digits) <= 19 and luhn(digits), "phone": 8 <= len(digits) <= 15}[kind]


def test_spans_match_the_patterns():
    rnd = random.Random(2)
    pieces = ["a", "@", ".", "b-c", "1", "23", "255", "256", "0", "+", " ", "-", "(", "é", "4111111111111111", "1.2.3.4", "x@y.z", "\n", "..", "+1 (555) 010-0199"]
    texts = ["".join(rnd.choices(pieces, k=rnd.randrange(40))) for _ in range(20_000)]
    for text in texts:
        want = [(k, m.start(), m.end()) for k, p in PATTERNS.items() for m in re.finditer(p, text) if valid(k, m[0])]
        assert [s for s in spans_of(text) if s[0] in PATTERNS] == want, text


def test_cues_and_masking(spark):
    texts = ["mail é@x a.b@c.de, IBAN: GB82 WEST 1234 5698 7654 32!", "password=hunter2x and Token = abcd", "ftp://me:pw@host/x", None, "", "no data, no token here",
             "1" * 200_000]
    df = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)] * 2, "id int, text string, n_chars int")
    got = {r.id: [s.kind for s in r.spans] for r in find_personal_data(df).collect()}
    assert got == {0: ["email", "account"], 1: ["secret", "secret"], 2: ["login"], 3: [], 4: [], 5: [], 6: []}
    masked = mask_personal_data(df)
    assert masked.columns == df.columns and masked.count() == 14
    rows = {r.id: r for r in masked.collect()}
    assert [rows[i].text for i in range(4)] == ["mail é@x [EMAIL], IBAN: [ACCOUNT]!", "password=[SECRET] and Token = [SECRET]", "ftp://[LOGIN]@host/x", None]
    assert rows[0].n_chars == len(rows[0].text) and rows[3].n_chars == 0
    assert find_personal_data(df.limit(0)).count() == 0


def test_documents_report_what_they_hold(spark, tmp_out):
    rows = [(1, "ask a@b.de or c@d.de"), (2, "host 10.0.0.1, call +1 555 010 0199"), (3, "card 4111 1111 1111 1111, password=hunter2x"), (4, None), (5, "")]
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(f"{tmp_out}/documents.parquet")
    got = {r.doc_id: r for r in personal_data_spans(spark, tmp_out).collect()}
    counts = {i: (r.n_email, r.n_ip, r.n_card, r.n_phone) for i, r in got.items()}
    assert counts == {1: (2, 0, 0, 0), 2: (0, 1, 0, 1), 3: (0, 0, 1, 0), 4: (0, 0, 0, 0), 5: (0, 0, 0, 0)}
    assert got[1].spans == "email:4:10,email:14:20" and got[4].spans == ""
    assert got[1].base_sha256 == hashlib.sha256(got[1].spans.encode()).hexdigest()
    assert got[3].spans == "card:5:24,secret:35:43"
    assert got[3].base_sha256 == hashlib.sha256(b"card:5:24").hexdigest()


def test_very_long_numbers_and_logins():
    """The login is made up for the test."""
    assert spans_of("0" * 5000 + ".1.1.1") == [("ip", 0, 5006)] and spans_of("1" * 5000 + ".1.1.1") == []
    login = "user:" + "~t0ken" * 50
    assert ("login", 8, 8 + len(login)) in spans_of(f"https://{login}@host.example/path")
