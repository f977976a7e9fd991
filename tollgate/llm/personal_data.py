"""Find and mask personal data by expanding anchors.

One Aho-Corasick pass over a text finds the anchors: at-signs, plus signs,
digits, address schemes and the words that introduce a secret or an account
number.  A small parser for each kind then expands the anchor to its full
boundaries and validates what it found.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache

import ahocorasick
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tollgate.llm.tables import map_texts, read

#: In the order in which spans are listed.
KINDS = ("email", "ip", "card", "phone", "account", "login", "secret")
#: Words that introduce an account number or a secret.
CUES = {"account": ("iban",), "secret": ("password", "passwd", "pwd", "passphrase", "token", "secret", "api_key", "apikey", "api key", "access key")}

SPANS = T.StructType([T.StructField("spans", T.ArrayType(T.StructType([
    T.StructField("kind", T.StringType()), T.StructField("start", T.IntegerType()), T.StructField("end", T.IntegerType())])))])

_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DIGITS = frozenset("0123456789")
_DOMAIN = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_IBAN = re.compile(r"[\s:=]{0,4}([A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]){11,30})(?![A-Za-z0-9])")
_USER = re.compile(r"://([^\s/@:]++(?::[^\s/@]*+)?)@[A-Za-z0-9]")
_SECRET = re.compile(r"[\"']?\s{0,3}[=:]\s{0,3}[\"']?([^\s\"']{4,})")


@lru_cache(1)
def _anchors() -> ahocorasick.Automaton:
    found = ahocorasick.Automaton()
    for sign in "@+0123456789":
        found.add_word(sign, sign if sign in "@+" else "0")
    found.add_word("://", "login")
    for kind, cues in CUES.items():
        for cue in cues:
            for spelled in {cue, cue.capitalize(), cue.upper()}:
                found.add_word(spelled, kind)
    found.make_automaton()
    return found


def _luhn(digits: str) -> bool:
    total = sum(map(int, digits[-1::-2])) + sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return total % 10 == 0


def _valid_iban(text: str) -> bool:
    text = text.replace(" ", "")
    return int("".join(str(int(c, 36)) for c in text[4:] + text[:4])) % 97 == 1


def _expand(text: str) -> Iterator[tuple[int, int, int]]:
    """(place in KINDS, start, end) for each span; matches of a kind never overlap."""
    email = ip = card = secret = 0  # where the last match of the kind ended, valid or not
    for at, anchor in _anchors().iter(text):
        if anchor == "0":
            if at >= ip and (at == 0 or text[at - 1] not in _DIGITS) and (m := _IP.match(text, at)):
                ip = m.end()
                if all(len(part) < 4 and int(part or 0) < 256 for part in (p.lstrip("0") for p in m[0].split("."))):
                    yield 1, at, ip
            if at >= card and (m := _CARD.match(text, at)):
                card = m.end()
                if 16 <= len(digits := m[0].replace(" ", "").replace("-", "")) <= 19 and _luhn(digits):
                    yield 2, at, card
        elif anchor == "@":
            start = at
            while start > email and text[start - 1] in _LOCAL:
                start -= 1
            if start < at and (m := _DOMAIN.match(text, at + 1)):
                email = m.end()
                yield 0, start, email
        elif anchor == "+":
            if (m := _PHONE.match(text, at)) and 8 <= sum(c in _DIGITS for c in m[0]) <= 15:
                yield 3, at, m.end()
        elif anchor == "account":
            if (m := _IBAN.match(text, at + 1)) and _valid_iban(m[1]):
                yield 4, *m.span(1)
        elif anchor == "login":
            if m := _USER.match(text, at - 2):
                yield 5, *m.span(1)
        elif at >= secret and (m := _SECRET.match(text, at + 1)):
            secret = m.end()
            yield 6, *m.span(1)


def spans_of(text: str | None) -> list[tuple[str, int, int]]:
    """All spans of one text as (kind, start, end) in code points, by kind and then by start."""
    return [(KINDS[k], a, b) for k, a, b in sorted(_expand(text))] if text else []


def find_personal_data(docs: DataFrame, text: str = "text", keep_text: bool = True) -> DataFrame:
    """Add the column ``spans``: (kind, start, end) of everything found, end exclusive, in code points.

    Null and empty texts have no spans.  Spans of different kinds may overlap.
    Every row counts for itself.  An input column ``spans`` is replaced.
    """
    kinds = SPANS["spans"].dataType.elementType.names
    return map_texts(docs, text, SPANS, lambda b: {
        "spans": [[dict(zip(kinds, s)) for s in spans_of(t)] for t in b.column(text).to_pylist()]}, keep_text)


def _masked(text: str | None) -> str | None:
    spans = sorted((a, b, kind) for kind, a, b in spans_of(text))
    if not spans:
        return text
    out, done = [], 0
    for a, b, kind in spans:
        if a >= done:
            out += [text[done:a], f"[{kind.upper()}]"]
        done = max(done, b)
    return "".join([*out, text[done:]])


def mask_personal_data(docs: DataFrame, text: str = "text") -> DataFrame:
    """Replace each span by its kind in brackets; overlapping spans become one.

    All other columns stay as they are, but for ``n_chars``, which follows the
    new text where there is such a column.
    """
    new = T.StructType([T.StructField(text, T.StringType())])
    masked = map_texts(docs, text, new, lambda b: {text: [_masked(t) for t in b.column(text).to_pylist()]})
    if "n_chars" in docs.columns:
        kind = docs.schema["n_chars"].dataType
        masked = masked.withColumn("n_chars", F.when(F.col(text).isNull(), F.col("n_chars")).otherwise(F.length(text)).cast(kind))
    return masked.select(*docs.columns)


def _listed(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def personal_data_spans(spark: SparkSession, tables: str) -> DataFrame:
    """Where every document holds personal data, and how much of each common kind."""
    found = find_personal_data(read(spark, tables, "documents").select("doc_id", "text"), keep_text=False)
    base = KINDS[:4]
    counts = [F.expr(f"size(filter(spans, s -> s.kind = '{k}'))").cast("long").alias(f"n_{k}") for k in base]
    listed = _listed(F.filter("spans", lambda s: s["kind"].isin(*base)))
    return found.select("doc_id", *counts, F.sha2(listed, 256).alias("base_sha256"), _listed(F.col("spans")).alias("spans"))
