"""Jobs applying submitted batches to the ``fts`` part table.

The part table starts as the stored panel's ``fts`` columns, one row per
distinct row. Accepted batch rows are appended to it with their ``batch_id``;
the first batch that brings ``AASLRIND`` adds that column, and older rows
read it as null (Parquet schema merging on read, no rewrite).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarterlake.operators import append
from quarterlake.session import work_dir
from quarterlake.sources.tables import FTS_BATCHES, read_panel, read_table

FTS_COLUMNS = ("CALLYMD", "CERT", "ASSET", "DEPDOM", "EQ")
TABLE_COLUMNS = FTS_COLUMNS + ("AASLRIND", "batch_id")


def seed_part_table(panel: DataFrame, path: str) -> None:
    """Start a new part table at ``path`` (which must not exist yet) from the
    panel's distinct fts rows."""
    panel.select(*FTS_COLUMNS).distinct().write.parquet(path)


def read_part_table(spark: SparkSession, path: str) -> DataFrame:
    df = spark.read.option("mergeSchema", "true").parquet(path)
    for c in TABLE_COLUMNS:
        if c not in df.columns:
            df = df.withColumn(c, F.lit(None).cast("string" if c == "AASLRIND" else "bigint"))
    return df.select(*TABLE_COLUMNS)


def apply_batches(batches: DataFrame, table_path: str, mitigate: bool = False) -> DataFrame:
    """Judge all batches against the part table, append the accepted rows and
    return the outcomes (one row per batch)."""
    spark = batches.sparkSession
    stored = spark.read.parquet(table_path).select(*append.KEY)
    outcomes, rows = append.guarded_append(batches, stored, mitigate)
    outcomes = outcomes.cache()
    outcomes.count()
    rows.select(*FTS_COLUMNS, "AASLRIND", "batch_id").write.mode("append").parquet(table_path)
    return outcomes


def _batches(spark, root):
    return read_table(spark, root, FTS_BATCHES)


def _stored_keys(spark, root):
    return read_panel(spark, root).select(*append.KEY)


def check_part_allowed(spark: SparkSession, root: str) -> DataFrame:
    return append.check_part_allowed(_batches(spark, root))


def overlapping_keys(spark: SparkSession, root: str) -> DataFrame:
    return append.overlapping_keys(_batches(spark, root), _stored_keys(spark, root))


def new_rows_only(spark: SparkSession, root: str) -> DataFrame:
    return append.new_rows_only(_batches(spark, root), _stored_keys(spark, root))


def check_key_overlap(spark: SparkSession, root: str) -> DataFrame:
    return append.check_key_overlap(_batches(spark, root), _stored_keys(spark, root))


def _run(spark: SparkSession, root: str, mitigate: bool) -> tuple[DataFrame, str]:
    path = work_dir(spark, "fts_part_table")
    seed_part_table(read_panel(spark, root), path)
    return apply_batches(_batches(spark, root), path, mitigate), path


def guarded_append(spark: SparkSession, root: str) -> DataFrame:
    return _run(spark, root, mitigate=False)[0]


def guarded_append_mitigate(spark: SparkSession, root: str) -> DataFrame:
    return _run(spark, root, mitigate=True)[0]


def fts_table_after_append(spark: SparkSession, root: str) -> DataFrame:
    _, path = _run(spark, root, mitigate=False)
    return read_part_table(spark, path)


# Reference SQL (DuckDB, tables as views named after them): each batch is
# judged alone against the stored panel's keys.

CHECK_PART_ALLOWED_SQL = """
SELECT batch_id, ANY_VALUE(part) AS part, COUNT(*) AS n_rows FROM fts_batches
GROUP BY batch_id
HAVING NOT COALESCE(lower(ANY_VALUE(part)) IN ('cdi', 'stru', 'fts', 'rat'), FALSE)
"""

OVERLAPPING_KEYS_SQL = """
SELECT DISTINCT b.batch_id, b.CALLYMD, b.CERT FROM fts_batches b
WHERE b.CERT IS NOT NULL
  AND EXISTS (SELECT 1 FROM bank_panel p WHERE p.CALLYMD = b.CALLYMD AND p.CERT = b.CERT)
"""

NEW_ROWS_ONLY_SQL = """
SELECT DISTINCT b.batch_id, b.CALLYMD, b.CERT, b.ASSET, b.DEPDOM, b.EQ, b.AASLRIND
FROM fts_batches b
WHERE b.CERT IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM bank_panel p WHERE p.CALLYMD = b.CALLYMD AND p.CERT = b.CERT)
"""

CHECK_KEY_OVERLAP_SQL = """
WITH k AS (SELECT DISTINCT batch_id, CALLYMD, CERT FROM fts_batches WHERE CERT IS NOT NULL),
p AS (SELECT DISTINCT CALLYMD, CERT FROM bank_panel),
s AS (SELECT k.batch_id, COUNT(*) AS n_keys, COUNT(p.CERT) AS n_stored
      FROM k LEFT JOIN p ON p.CALLYMD = k.CALLYMD AND p.CERT = k.CERT GROUP BY k.batch_id),
r AS (SELECT batch_id, COUNT(*) AS n_rows FROM fts_batches GROUP BY batch_id)
SELECT r.batch_id, r.n_rows, CAST(COALESCE(s.n_keys, 0) AS BIGINT) AS n_keys,
       CAST(COALESCE(s.n_stored, 0) AS BIGINT) AS n_stored,
       CASE WHEN COALESCE(s.n_stored, 0) = COALESCE(s.n_keys, 0) THEN 'replay'
            WHEN COALESCE(s.n_stored, 0) = 0 THEN 'new' ELSE 'conflict' END AS class
FROM r LEFT JOIN s ON r.batch_id = s.batch_id
"""
