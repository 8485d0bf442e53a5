"""Jobs over the tables of a data folder: each applies one operator to all rows.

Every job takes the session and the folder that holds documents.parquet,
pages.parquet and embeddings.parquet.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarterlake.llm import personal_data, secrets
from quarterlake.llm.bpe import encode_documents
from quarterlake.llm.html_text import extract_text
from quarterlake.llm.language import add_language, fit_languages
from quarterlake.llm.line_dedup import drop_shared_lines
from quarterlake.llm.mixing import draw_copies
from quarterlake.llm.packing import pack_documents
from quarterlake.llm.phrases import collocations
from quarterlake.llm.simhash import near_duplicates
from quarterlake.llm.vector_search import index_vectors, search
from quarterlake.sources.tables import read_table


def near_duplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate component of every document."""
    return near_duplicates(read_table(spark, root, "documents"))


def shared_lines(spark: SparkSession, root: str) -> DataFrame:
    """How many lines of each document go because many documents share them, and
    the hash of what stays."""
    kept = drop_shared_lines(read_table(spark, root, "documents").select("doc_id", "text"))
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """The main text of every web page."""
    return extract_text(read_table(spark, root, "pages")).withColumn("n_chars", F.length("text").cast("long"))


def _joined(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def _count(spans: str, kind: str) -> Column:
    return F.size(F.filter(spans, lambda s: s["strict"] & (s["kind"] == kind))).cast("long").alias(f"n_{kind}")


def _span_report(found: DataFrame, spans: str, kinds: list[str]) -> DataFrame:
    """Counts and a digest of the strict spans of each kind, and all spans."""
    strict = F.filter(spans, lambda s: s["strict"])
    return found.select("doc_id", *[_count(spans, kind) for kind in kinds],
                        F.sha2(_joined(strict), 256).alias("base_sha256"), _joined(F.col(spans)).alias("spans"))


def personal_data_spans(spark: SparkSession, root: str) -> DataFrame:
    """E-mail addresses, IP addresses, card and phone numbers in every document."""
    found = personal_data.find_personal_data(read_table(spark, root, "documents"))
    return _span_report(found, "personal_spans", personal_data.KINDS)


def secret_spans(spark: SparkSession, root: str) -> DataFrame:
    """Passwords, access keys and other secrets in every document."""
    return _span_report(secrets.find_secrets(read_table(spark, root, "documents")), "secret_spans", secrets.KINDS)


def nearest_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The five vectors with the largest inner product for every fiftieth vector."""
    vectors = read_table(spark, root, "embeddings")
    return search(index_vectors(vectors), vectors.where("vec_id % 50 = 0"))


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Language of every document, by a model that never saw the held-out fifth."""
    docs = read_table(spark, root, "documents").select("doc_id", "text", "lang").withColumn(
        "held_out", F.crc32(F.col("doc_id").cast("string")) % 5 == 0)
    return add_language(docs.select("doc_id", "text", "held_out"), fit_languages(docs.where(~F.col("held_out")))) \
        .select("doc_id", "held_out", "lang_pred", "score")


def packed_documents(spark: SparkSession, root: str) -> DataFrame:
    """Where each piece of every document lies in sequences of 2,048 tokens."""
    return pack_documents(read_table(spark, root, "documents")).select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def encoded_documents(spark: SparkSession, root: str) -> DataFrame:
    """Token count of every document, with hashes of its ids and of what they decode to."""
    decoded = encode_documents(read_table(spark, root, "documents"), decoded=True)
    return decoded.select("doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
                          F.sha2("ids", 256).alias("ids_sha256"), F.sha2("data", 256).alias("decoded_sha256"))


def mixed_documents(spark: SparkSession, root: str) -> DataFrame:
    """How many words a mix of all sources takes from each document."""
    return draw_copies(read_table(spark, root, "documents")).select(
        "doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))


def frequent_phrases(spark: SparkSession, root: str) -> DataFrame:
    """The 2,000 phrases of each language whose words stick together most."""
    return collocations(read_table(spark, root, "documents"))
