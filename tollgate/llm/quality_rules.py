"""Quality rules as a ledger: every rule is evaluated once, policies come later.

``rule_ledger`` adds a document's measurements and one number whose bits tell
which rules it fails.  A policy is a versioned set of rules; applying one, or
asking what a rule alone rejects, only looks at the bits.

All of this is built from Spark's own functions.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tollgate.llm.tables import read

MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_capitals")

#: Rule names by bit, and when a document fails; new rules go to the end.
RULES: dict[str, str] = {
    "few_words": "n_words < 50",
    "repeated_passages": "100 * n_repeat_words > 50 * n_words",
    "symbols": "10 * n_symbols > n_words",
    "capitals": "2 * n_capitals > word_chars",
    "repeated_lines": "2 * n_dup_lines > n_lines AND n_lines > 4",
    "long_words": "word_chars > 100 * n_words",
}

#: Which rules reject a document, by policy version.
POLICIES: dict[str, tuple[str, ...]] = {
    "length-and-repetition": ("few_words", "repeated_passages"),
    "prose": tuple(RULES),
}

_BLANKS = " \t\n\v\f\r"
_CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def _without(text: str, signs: str) -> Column:
    """How many characters are left when some are taken out."""
    return F.length(F.translate(text, signs, "")).cast("long")


#: Each 3-word window's hash with its place.
_WINDOWS = "transform(sequence(0, size(_words) - 3), i -> struct(xxhash64(_words[i], _words[i + 1], _words[i + 2]) AS hash, CAST(i AS long) AS place))"
#: Places of the windows that occur twice or more; once sorted, equal windows are neighbours.
_TWICE = """transform(
    filter(_windows, (w, i) -> w.hash = get(_windows, i - 1).hash OR w.hash = get(_windows, i + 1).hash), w -> w.place)"""
#: How many words the windows at these places cover together.
_COVERED = "aggregate(transform(_places, (p, i) -> least(3L, coalesce(get(_places, i + 1) - p, 3L))), 0L, (a, b) -> a + b)"


def rule_ledger(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add the columns of ``MEASURES`` and ``failures``, the bits of the rules that a document fails.

    Words are runs of characters other than blanks and the controls from tab
    to carriage return.  Null and empty texts measure 0 and fail for having
    few words.  New columns replace columns of the same name; columns that
    begin with an underscore are used inside, and such input columns must be
    renamed first.  Every row counts for itself.
    """
    full = docs.drop(*MEASURES, "failures").withColumn("_text", F.coalesce(text, F.lit("")))
    full = full.withColumns({
        "_words": F.array_remove(F.split(F.translate("_text", _BLANKS, " " * len(_BLANKS)), " "), ""),
        "_lines": F.filter(F.split("_text", "\n"), lambda x: F.length(F.translate(x, _BLANKS, "")) > 0),
        "word_chars": _without("_text", _BLANKS),
        "n_symbols": F.length("_text") - _without("_text", "#*$%&|<>"),
        "n_capitals": F.length("_text") - _without("_text", _CAPITALS),
    })
    full = full.withColumns({
        "n_words": F.size("_words").cast("long"),
        "n_lines": F.size("_lines").cast("long"),
        "n_dup_lines": (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long"),
    })
    none = F.array().cast("array<struct<hash: long, place: long>>")
    full = full.withColumn("_windows", F.when(F.size("_words") > 3, F.sort_array(F.expr(_WINDOWS))).otherwise(none))
    full = full.withColumn("_places", F.sort_array(F.expr(_TWICE)))
    full = full.withColumn("n_repeat_words", F.expr(_COVERED))
    bits = [F.when(F.expr(rule), F.lit(1 << k)).otherwise(F.lit(0)).cast("long") for k, rule in enumerate(RULES.values())]
    full = full.withColumn("failures", reduce(lambda a, b: a.bitwiseOR(b), bits))
    # Results leave through inline(), which the optimizer moves no filter across: a filter on them
    # would otherwise repeat the whole computation for each mention of a measurement.
    own = [c for c in docs.columns if c not in (*MEASURES, "failures")]
    return full.select(*own, F.inline(F.array(F.struct(*MEASURES, "failures"))))


def policy_mask(policy: str) -> int:
    return sum(1 << k for k, rule in enumerate(RULES) if rule in POLICIES[policy])


def passes(policy: str) -> Column:
    """True where a document of the ledger fails none of the policy's rules."""
    return F.col("failures").bitwiseAND(policy_mask(policy)) == 0


def rule_effects(ledger: DataFrame, policy: str) -> DataFrame:
    """For each rule of a policy, how many documents fail it, and how many only it rejects.

    The ledger is first counted by its bits, so at most one row for each
    combination of failures is left to look at.
    """
    patterns = ledger.groupBy(F.col("failures").bitwiseAND(policy_mask(policy)).alias("failed")).count()
    rules = F.explode(F.array(*[F.struct(F.lit(r).alias("rule"), F.lit(1 << k).cast("long").alias("bit")) for k, r in enumerate(RULES) if r in POLICIES[policy]]))
    return (
        patterns.select("failed", "count", rules.alias("r"))
        .groupBy("r.rule")
        .agg(
            F.sum(F.when(F.col("failed").bitwiseAND(F.col("r.bit")) != 0, F.col("count")).otherwise(0)).alias("n_failed"),
            F.sum(F.when(F.col("failed") == F.col("r.bit"), F.col("count")).otherwise(0)).alias("n_failed_alone"),
        )
    )


def keep_prose(docs: DataFrame, policy: str = "prose") -> DataFrame:
    """The documents, with their own columns, that pass a policy."""
    own = docs.select(F.col("text").alias("_own_text"), F.struct(*docs.columns).alias("_row"))
    return rule_ledger(own, "_own_text").where(passes(policy)).select("_row.*")


def document_quality(spark: SparkSession, tables: str) -> DataFrame:
    """Measurements and verdict for every document."""
    ledger = rule_ledger(read(spark, tables, "documents").select("doc_id", "text"))
    return ledger.select(
        "doc_id", *MEASURES[:5], (~passes("length-and-repetition")).alias("base_failed"), passes("prose").alias("kept"), "failures",
    )
