"""From raw documents to token ids: the stages of a training corpus, in order.

Each stage takes (spark, docs, tables) and returns a DataFrame.  All but the
last return the columns of the documents; ``run`` writes what a stage returns
to the shared work folder and hands the written table to the next one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tollgate.llm.decontaminate import remove_contaminated
from tollgate.llm.near_duplicates import remove_near_duplicates
from tollgate.llm.personal_data import mask_personal_data
from tollgate.llm.pieces import encode_documents
from tollgate.llm.quality_rules import keep_prose
from tollgate.llm.tables import read, saved


def quality(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Drop documents that fail a quality rule."""
    return keep_prose(docs)


def near_duplicates(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return remove_near_duplicates(docs)


def benchmarks(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Drop documents that benchmark passages make up a twentieth of or more."""
    return remove_contaminated(docs, read(spark, tables, "benchmark"))


def personal_data(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Mask personal data in the texts."""
    return mask_personal_data(docs)


def token_ids(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Add the token ids of the texts."""
    return encode_documents(docs)


STAGES = [
    ("quality rules", quality),
    ("near-duplicates", near_duplicates),
    ("benchmark passages", benchmarks),
    ("personal data", personal_data),
    ("token ids", token_ids),
]


def run(spark: SparkSession, tables: str) -> DataFrame:
    """All stages over the documents of a folder of tables."""
    docs = read(spark, tables, "documents")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, tables), name.replace(" ", "-"))
    return docs
