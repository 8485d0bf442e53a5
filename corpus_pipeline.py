"""Prepare a corpus for training: from raw documents to packed token sequences.

Each stage takes the session, the documents that the stage before it kept, and
the data folder. All but the last return documents again: doc_id, text, lang,
source, n_chars. What a stage returns is written before the next one reads it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarterlake.llm.language import UNKNOWN, add_language, fit_languages
from quarterlake.llm.line_dedup import drop_shared_lines
from quarterlake.llm.packing import pack_documents
from quarterlake.llm.personal_data import mask_personal_data
from quarterlake.llm.simhash import drop_near_duplicates
from quarterlake.session import cut_lineage
from quarterlake.sources.tables import read_table

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def _documents(docs: DataFrame) -> DataFrame:
    return docs.withColumn("n_chars", F.length("text").cast("long")).select(COLUMNS)


def keep_known_languages(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents without a recognisable language; fill in a missing lang."""
    found = add_language(docs, fit_languages(docs)).where(F.col("lang_pred") != UNKNOWN)
    return _documents(found.withColumn("lang", F.coalesce("lang", "lang_pred")))


def drop_common_lines(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop long lines that five or more documents share, but for their last copy."""
    return _documents(drop_shared_lines(docs))


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep the smallest doc_id of each group of near duplicates."""
    return _documents(drop_near_duplicates(docs))


def mask_contacts(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Replace personal data by its kind."""
    return _documents(mask_personal_data(docs))


def pack_sequences(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Tokenize the documents and pack them into sequences of 2,048 tokens."""
    return pack_documents(docs)


STAGES = [
    ("language", keep_known_languages),
    ("lines", drop_common_lines),
    ("near duplicates", keep_one_of_near_duplicates),
    ("personal data", mask_contacts),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to the documents of a data folder."""
    docs = read_table(spark, root, "documents")
    for name, stage in STAGES:
        docs = cut_lineage(stage(spark, docs, root), name.replace(" ", "-"))
    return docs
