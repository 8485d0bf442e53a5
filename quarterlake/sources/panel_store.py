"""A panel store: Parquet partitioned by quarter, with a commit log.

Layout under the store folder:

* ``data/run=<id>/CALLYMD=<date>/`` – what one run wrote, one partition per
  quarter, zstd Parquet files;
* ``_commits/`` – one row per quarter whose write finished
  ``(quarter_end, n_rows, committed_at, run_id, schema_ddl)``;
* ``_reports/`` – quarters a run refused, with the checks that failed.

The newest commit record of a quarter names the run folder its rows are read
from. Output of a run that stopped before its commit is therefore never read,
and a quarter written again keeps its earlier rows until the new ones are
complete. Nothing is deleted; folders that no commit names can be removed by
the store's owner.

Quarters written by different runs may type a column differently (a column
that turns fractional, say). The commit log keeps each quarter's schema, and
the store is read in groups of quarters sharing one schema, each cast to the
widened common type, so stored files are never rewritten to change a type.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

DATA = "data"
COMMITS = "_commits"
REPORTS = "_reports"

_COMMIT_SCHEMA = T.StructType([
    T.StructField("quarter_end", T.DateType(), False),
    T.StructField("n_rows", T.LongType(), True),
    T.StructField("committed_at", T.TimestampNTZType(), False),
    T.StructField("run_id", T.StringType(), False),
    T.StructField("schema_ddl", T.StringType(), True),
])


def ddl_of(df: DataFrame) -> str:
    return ", ".join(f"{_q(f.name)} {f.dataType.simpleString()}" for f in df.schema.fields)


def read_or_none(spark: SparkSession, path: str, schema=None) -> DataFrame | None:
    try:
        reader = spark.read.schema(schema) if schema is not None else spark.read
        df = reader.parquet(path)
        df.schema  # resolves the path
        return df
    except AnalysisException:
        return None


def committed_quarters(spark: SparkSession, store: str) -> list[dt.date]:
    """Quarters whose write finished, from the commit log (metadata)."""
    log = read_or_none(spark, f"{store}/{COMMITS}", _COMMIT_SCHEMA)
    if log is None:
        return []
    return sorted({r[0] for r in log.select("quarter_end").distinct().collect()})


def stage_quarters(rows: DataFrame, store: str, quarters: list[dt.date], run_id: str) -> str:
    """Write the rows of ``quarters`` to the run's own folder, uncommitted.

    Rows are rebalanced on the report date before writing: adaptive execution
    sizes the write tasks from the shuffle's statistics, splitting a large
    quarter over several tasks and packing small ones together, so each
    quarter gets a few well-sized files without a sampling pass. Returns the
    folder.
    """
    folder = f"{store}/{DATA}/run={run_id}"
    (rows.where(F.col("CALLYMD").isin(list(quarters))).hint("rebalance", "CALLYMD")
         .write.option("compression", "zstd").partitionBy("CALLYMD").parquet(folder))
    return folder


def write_quarters(rows: DataFrame, store: str, quarters: list[dt.date],
                   counts: dict | None = None) -> str:
    """Write the rows of ``quarters`` into the store and commit them.

    The quarters' earlier rows, if any, are replaced at the moment of the
    commit. ``counts`` (rows per quarter), when known, spares a read-back.
    Returns the run id.
    """
    spark = rows.sparkSession
    run_id = uuid.uuid4().hex
    if not quarters:
        return run_id
    folder = stage_quarters(rows, store, quarters, run_id)
    if counts is None:
        written = spark.read.schema(ddl_of(rows)).parquet(folder)
        counts = dict((r[0], r[1]) for r in written.groupBy("CALLYMD").count().collect())
    now = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    ddl = ddl_of(rows)
    log = spark.createDataFrame(
        [(q, int(counts.get(q, 0)), now, run_id, ddl) for q in quarters], _COMMIT_SCHEMA)
    log.coalesce(1).write.mode("append").parquet(f"{store}/{COMMITS}")
    return run_id


def report_refused(checks: DataFrame, store: str, run_id: str) -> None:
    """Append the refused quarters of a run to the store's report log."""
    (checks.withColumn("run_id", F.lit(run_id))
           .coalesce(1).write.mode("append").parquet(f"{store}/{REPORTS}"))


def committed_layouts(spark: SparkSession, store: str) -> dict[str, list[tuple[dt.date, str]]]:
    """``(quarter, run)`` of every stored quarter, grouped by the schema written.

    A quarter written twice (a re-export) counts with its latest commit;
    quarters committed without rows have no files and are left out.
    """
    log = read_or_none(spark, f"{store}/{COMMITS}", _COMMIT_SCHEMA)
    if log is None:
        return {}
    latest: dict = {}
    for r in log.collect():
        q = r["quarter_end"]
        if q not in latest or r["committed_at"] >= latest[q]["committed_at"]:
            latest[q] = r
    groups: dict[str, list[tuple[dt.date, str]]] = {}
    for q, r in sorted(latest.items()):
        if r["n_rows"]:
            groups.setdefault(r["schema_ddl"], []).append((q, r["run_id"]))
    return groups


def read_store(spark: SparkSession, store: str, columns: tuple[str, ...] = (),
               quarters: list[dt.date] | None = None) -> DataFrame | None:
    """Committed rows of the store (optionally only ``quarters``).

    Each group of quarters is read from its own partitions with its own
    schema, then the groups are stacked: every column of any group, with one
    widened type each. ``columns`` come first after the keys, in that order.
    """
    wanted = set(quarters) if quarters is not None else None
    base = f"{store}/{DATA}"
    out = None
    for ddl, stored in committed_layouts(spark, store).items():
        paths = [f"{base}/run={run}/CALLYMD={q}" for q, run in stored
                 if wanted is None or q in wanted]
        if not paths:
            continue
        names = [f.name for f in T.StructType.fromDDL(ddl).fields]
        part = (spark.read.schema(ddl).option("basePath", base).parquet(*paths)
                     .select(*[_q(c) for c in names]))
        out = part if out is None else widen_union(out, part)
    if out is None:
        return None
    first = [c for c in dict.fromkeys(("CALLYMD", "CERT", *columns)) if c in set(out.columns)]
    rest = [c for c in out.columns if c not in set(first)]
    return out.select(*[_q(c) for c in first + rest])


def _q(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def widen_union(base: DataFrame, extra: DataFrame | None) -> DataFrame:
    """Stack two panels by column name with one type per column.

    Columns missing on one side are null there. A column that is integral on
    one side and fractional on the other becomes double; any other mismatch
    becomes string. The stored files keep their own types; the widening
    happens as the panel is read.
    """
    if extra is None:
        return base
    bt = dict((f.name, f.dataType) for f in base.schema.fields)
    et = dict((f.name, f.dataType) for f in extra.schema.fields)
    cols = list(base.columns) + [c for c in extra.columns if c not in bt]
    common = {}
    for c in cols:
        a, b = bt.get(c), et.get(c)
        if a is None or b is None or a == b:
            common[c] = a or b
        elif isinstance(a, T.NumericType) and isinstance(b, T.NumericType):
            common[c] = T.DoubleType()
        else:
            common[c] = T.StringType()

    def shape(df, types):
        return df.selectExpr(*[
            f"CAST({_q(c) if c in types else 'NULL'} AS {common[c].simpleString()}) AS {_q(c)}"
            for c in cols])
    return shape(base, bt).unionByName(shape(extra, et))
