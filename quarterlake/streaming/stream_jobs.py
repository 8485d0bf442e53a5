"""Structured Streaming versions of the panel and release jobs.

Two patterns are used.

* **Stateful aggregation** (industry summary, deposit concentration): the
  stream is aggregated by Spark's state store in complete mode; distinct
  counts come from streaming ``dropDuplicates`` on (quarter, bank) and
  (quarter, owner) ahead of the count, so no per-quarter set is ever held in
  one place. Each trigger overwrites a small result table (one row per
  quarter, or per quarter and owner), which makes replays harmless.

* **Staged micro-batches** (ownership changes, guarded appends, archive
  checks, panel ingest): their results depend on order or on whole members
  (a header or an encoding settled over all lines), so each micro-batch is
  first written to a staging folder of its own epoch (overwritten if the
  epoch is replayed after a failure), and the batch operators then bring the
  result up to date: ownership changes and archive checks recompute only the
  quarters a micro-batch can affect; append outcomes and the panel export are
  settled from everything staged once the stream is drained. Restarting from the
  checkpoint never stages an epoch twice, appended rows are derived from the
  staged input rather than accumulated, and exported quarters are guarded by
  the panel store's commit log, so nothing is appended or written twice.

Every job drains what is available (``availableNow``) and returns the result
once all input has arrived. Checkpoints live below the session's checkpoint
folder unless a folder is given. A job only ever rewrites folders inside its
own output folder (its per-epoch staging and result versions, when an epoch
is replayed).
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quarterlake.functions.ids import bhc_id
from quarterlake.operators import append, ownership, summary
from quarterlake.operators.concentration import DEFAULT_CUTOFF
from quarterlake.operators.export import keyed_rows, quarter_checks
from quarterlake.session import cut_lineage, work_dir
from quarterlake.sources import panel_store as ps
from quarterlake.sources import release as rel
from quarterlake.sources.archives import read_listing
from quarterlake.sources.results import publish
from quarterlake.sources.tables import (BANK_PANEL, FTS_BATCHES, RELEASE_LINES,
                                        RELEASE_MEMBERS, read_panel, read_table)
from quarterlake.sources.zip_source import ReleaseZips


def table_stream(spark: SparkSession, folder: str, name: str,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the Parquet files of table ``name`` found in ``folder``.

    A table that is itself a folder of part files, ``<name>.parquet/``, is
    streamed from that folder; otherwise the files ``<name>.parquet`` and
    ``<name>-*.parquet`` in ``folder`` are.
    """
    table = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{folder.rstrip('/')}/{name}.parquet")
    files = table.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    is_folder = files.exists(table) and files.getFileStatus(table).isDirectory()
    source, glob = (table.toString(), "*.parquet") if is_folder else (folder, f"{name}{{,-*}}.parquet")
    schema = spark.read.option("pathGlobFilter", glob).parquet(source).schema
    reader = spark.readStream.schema(schema).option("pathGlobFilter", glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source)


def _overwrite(path: str) -> Callable[[DataFrame, int], None]:
    def write(batch: DataFrame, epoch_id: int) -> None:
        batch.write.mode("overwrite").parquet(path)
    return write


def _run(query_builder, checkpoint: str):
    q = (query_builder.option("checkpointLocation", checkpoint)
         .trigger(availableNow=True).start())
    q.awaitTermination()
    if q.exception() is not None:
        raise q.exception()


# Stateful aggregations ------------------------------------------------------

def industry_summary_stream(rows: DataFrame, out: str) -> DataFrame:
    """Keep quarterly totals, bank and owner counts current; return the result.

    ``rows`` is a streaming DataFrame of panel rows in any order; repeated
    rows count in the sums, and counts are of distinct values.
    """
    spark = rows.sparkSession
    sums = (rows.groupBy("CALLYMD")
                .agg(F.sum("ASSET").alias("ASSET_SUM"), F.sum("DEPDOM").alias("DEPDOM_SUM"),
                     F.sum("EQ").alias("EQ_SUM")))
    banks = (rows.select("CALLYMD", "CERT").dropDuplicates(["CALLYMD", "CERT"])
                 .groupBy("CALLYMD").agg(F.count("*").alias("COUNT")))
    owners = (rows.select("CALLYMD", bhc_id().alias("owner"))
                  .dropDuplicates(["CALLYMD", "owner"])
                  .groupBy("CALLYMD").agg(F.count("*").alias("BHC_COUNT")))
    for name, df in (("sums", sums), ("banks", banks), ("owners", owners)):
        _run(df.writeStream.outputMode("complete").foreachBatch(_overwrite(f"{out}/{name}")),
             f"{out}/_checkpoints/{name}")
    return read_industry_summary(spark, out)


def read_industry_summary(spark: SparkSession, out: str) -> DataFrame:
    s = spark.read.parquet(f"{out}/sums")
    b = spark.read.parquet(f"{out}/banks")
    o = spark.read.parquet(f"{out}/owners")
    joined = (s.join(b, "CALLYMD", "left").join(o, "CALLYMD", "left")
               .select("CALLYMD",
                       *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c)
                         for c in ("ASSET_SUM", "DEPDOM_SUM", "EQ_SUM")],
                       F.coalesce("COUNT", F.lit(0)).cast("bigint").alias("COUNT"),
                       F.coalesce("BHC_COUNT", F.lit(0)).cast("bigint").alias("BHC_COUNT")))
    return summary.add_industry_ratios(joined).orderBy("CALLYMD")


def deposit_hhi_stream(rows: DataFrame, out: str, cutoff=DEFAULT_CUTOFF) -> DataFrame:
    """Keep owner deposits per quarter in streaming state; return the HHI."""
    spark = rows.sparkSession
    owners = (rows.where(F.col("CALLYMD") > F.lit(cutoff).cast("date"))
                  .select("CALLYMD", bhc_id().alias("BHC_ID"), "DEPDOM")
                  .groupBy("CALLYMD", "BHC_ID")
                  .agg(F.sum("DEPDOM").cast("double").alias("x")))
    _run(owners.writeStream.outputMode("complete").foreachBatch(_overwrite(f"{out}/owners")),
         f"{out}/_checkpoints/owners")
    per_q = (spark.read.parquet(f"{out}/owners").groupBy("CALLYMD")
                  .agg(F.sum(F.col("x") * F.col("x")).alias("sx2"), F.sum("x").alias("total")))
    hhi = F.when(F.col("total").isNotNull() & (F.col("total") != 0),
                 F.lit(10000.0) * F.col("sx2") / (F.col("total") * F.col("total")))
    return per_q.select("CALLYMD", hhi.alias("HHI")).orderBy("CALLYMD")


# Staged micro-batches -------------------------------------------------------

def stage_stream(rows: DataFrame, stage: str, checkpoint: str,
                 on_batch: Callable[[int], None] | None = None) -> None:
    """Write each micro-batch to ``stage/epoch=<id>`` and then call ``on_batch``.

    A replayed epoch overwrites its own folder, so staged rows never double.
    """
    def write(batch: DataFrame, epoch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{stage}/epoch={epoch_id}")
        if on_batch is not None:
            on_batch(epoch_id)
    _run(rows.writeStream.foreachBatch(write), checkpoint)


def read_stage(spark: SparkSession, stage: str, schema) -> DataFrame:
    """Everything staged so far, with the source table's schema."""
    try:
        df = spark.read.parquet(stage)
    except AnalysisException:
        return spark.createDataFrame([], schema)
    return df.select(*[F.col(f.name).cast(f.dataType) for f in schema.fields])


def ownership_changes_stream(rows: DataFrame, out: str) -> DataFrame:
    """Maintain the ownership-change list while panel rows arrive.

    Holder rows are de-duplicated by the stream's state before staging, so
    each distinct bank-quarter is staged once. A micro-batch touching
    quarters Q can only change the list's rows for Q, for the quarters just
    before Q, and for the latest quarter before and after it (the latest
    quarter has no rows). Only those quarters are recomputed, from the staged
    rows of those quarters and the ones after them, and written as a new
    version of each quarter: ``result/CALLYMD=<q>/epoch=<e>``, listed in
    ``versions``. The current list is, per quarter, its latest version; a
    quarter whose recomputation yields no rows simply has an empty latest
    version. Replayed epochs overwrite their own folders.
    """
    spark = rows.sparkSession
    cols = ["CALLYMD", "CERT", "RSSDID", "RSSDHCD", "RSSDHCR"]
    holders = rows.select(*cols).dropDuplicates(cols)
    schema = holders.schema
    stage = f"{out}/holders"

    def refresh(epoch_id: int) -> None:
        staged = read_stage(spark, stage, schema)
        touched = {r[0] for r in spark.read.parquet(f"{stage}/epoch={epoch_id}")
                   .select("CALLYMD").distinct().collect() if r[0] is not None}
        if not touched:
            return
        seen = {r[0] for r in staged.select("CALLYMD").distinct().collect() if r[0] is not None}
        before = seen - touched | _previously_seen(spark, out)
        affected = set(touched) | {_shift(q, -1) for q in touched} | {max(seen)}
        if before:
            affected.add(max(before))
        affected &= seen
        needed = affected | {_shift(q, 1) for q in affected}
        part = staged.where(F.col("CALLYMD").isin(sorted(needed)))
        changes = ownership.ownership_changes(part, seen, sorted(affected))
        (changes.withColumn("epoch", F.lit(epoch_id))
                .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
                .partitionBy("CALLYMD", "epoch").parquet(f"{out}/result"))
        (spark.createDataFrame([(q, epoch_id) for q in sorted(affected)],
                               "CALLYMD date, epoch bigint")
              .write.mode("overwrite").parquet(f"{out}/versions/epoch={epoch_id}"))
    stage_stream(holders, stage, f"{out}/_checkpoints/holders", refresh)
    return current_ownership_changes(spark, out)


def _shift(q, n: int):
    import datetime as _dt
    m = q.month + 3 * n
    y = q.year + (m - 1) // 12
    m = (m - 1) % 12 + 1
    nxt = _dt.date(y + (m == 12), m % 12 + 1, 1)
    return nxt - _dt.timedelta(days=1)


def _previously_seen(spark: SparkSession, out: str) -> set:
    try:
        v = spark.read.parquet(f"{out}/versions")
    except AnalysisException:
        return set()
    return {r[0] for r in v.select("CALLYMD").distinct().collect()}


def current_ownership_changes(spark: SparkSession, out: str) -> DataFrame:
    """The maintained list: each quarter's latest version."""
    from quarterlake.operators.ownership import CHANGE_COLUMNS
    try:
        versions = spark.read.parquet(f"{out}/versions")
        result = spark.read.parquet(f"{out}/result")
    except AnalysisException:
        return spark.createDataFrame([], ", ".join(
            f"{c} {'date' if c.startswith('CALLYMD') else 'boolean' if c == 'exists_next' else 'bigint'}"
            for c in CHANGE_COLUMNS))
    latest = versions.groupBy("CALLYMD").agg(F.max("epoch").alias("epoch"))
    return (result.join(F.broadcast(latest), ["CALLYMD", "epoch"], "left_semi")
                  .select(*CHANGE_COLUMNS).orderBy("CALLYMD", "CERT"))


def guarded_append_stream(batches: DataFrame, stored_keys: DataFrame, out: str,
                          mitigate: bool = False, name: str = "appended_fts") -> DataFrame:
    """Apply submitted batches as they arrive, with the outcomes of the
    ordered append.

    Rows of one batch may arrive apart and batches out of order, and a late
    batch submitted early changes the outcome of every later one. Arriving
    rows are therefore staged, and each time the stream is drained the part
    table is settled from all of them and published as the view ``name``:
    no batch is appended twice, also after a restart.
    """
    spark = batches.sparkSession
    stage = f"{out}/batches"
    stage_stream(batches, stage, f"{out}/_checkpoints/batches")
    staged = read_stage(spark, stage, batches.schema)
    outcomes, rows = append.guarded_append(staged, stored_keys, mitigate)
    publish(rows, f"{out}/appended", name)
    return outcomes


def archive_checks_stream(lines: DataFrame, listing: DataFrame, out: str) -> DataFrame:
    """Check release quarters for date and key problems as lines arrive.

    A member's header and encoding are only known once all its lines are in,
    so a quarter is re-checked whenever one of its members receives lines.
    Lines are staged by quarter directory (``lines/dir=<d>/epoch=<e>``), and
    each micro-batch re-checks only the directories it touched, reading just
    their folders; the result keeps one version per quarter and epoch, and
    the current checks are each quarter's latest version.
    """
    spark = lines.sparkSession
    schema = lines.schema
    staged_schema = T.StructType(list(schema.fields) + [
        T.StructField("dir", T.StringType()), T.StructField("epoch", T.LongType())])
    stage = f"{out}/lines"
    dir_of = F.substring_index(F.trim(F.col("member")), "/", 1)

    def checks_of(staged: DataFrame, dirs: list) -> DataFrame:
        facts = rel.source_facts(listing.where(dir_of.isin(dirs)), staged)
        return quarter_checks(keyed_rows(staged, facts), facts).select(
            "quarter_end", "single_date", "date_matches", "keys_ok")

    def write(batch: DataFrame, epoch_id: int) -> None:
        (batch.withColumn("dir", dir_of).withColumn("epoch", F.lit(epoch_id))
              .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
              .partitionBy("dir", "epoch").parquet(stage))
        touched = sorted(r[0] for r in batch.select(dir_of.alias("d")).distinct().collect())
        staged = spark.read.schema(staged_schema).parquet(stage).where(F.col("dir").isin(touched))
        checks = checks_of(staged.select(*[f.name for f in schema.fields]), touched)
        (checks.withColumn("epoch", F.lit(epoch_id))
               .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
               .partitionBy("quarter_end", "epoch").parquet(f"{out}/result"))
    _run(lines.writeStream.foreachBatch(write), f"{out}/_checkpoints/lines")
    return current_archive_checks(spark, out)


def current_archive_checks(spark: SparkSession, out: str) -> DataFrame:
    """Each quarter's latest checks."""
    try:
        result = spark.read.parquet(f"{out}/result")
    except AnalysisException:
        return spark.createDataFrame(
            [], "quarter_end date, single_date boolean, date_matches boolean, keys_ok boolean")
    latest = result.groupBy("quarter_end").agg(F.max("epoch").alias("epoch"))
    return (result.join(F.broadcast(latest), ["quarter_end", "epoch"], "left_semi")
                  .select("quarter_end", "single_date", "date_matches", "keys_ok"))


def panel_ingest_stream(lines: DataFrame, listing: DataFrame, stored: DataFrame,
                        store: str, out: str, complete: bool = False) -> DataFrame:
    """Ingest release lines from a stream; export pending quarters once all are in.

    Nothing in a line tells whether its member is complete, and a member
    cannot be judged before (its header and encoding depend on all its
    lines). A run therefore only stages what has arrived, unless the caller
    says with ``complete`` that the release is. Returns the store's rows. The
    commit log keeps a quarter from being written twice, also across restarts.
    """
    from quarterlake.plans.export_jobs import build_panel
    spark = lines.sparkSession
    stage = f"{out}/lines"
    stage_stream(lines, stage, f"{out}/_checkpoints/lines")
    columns = ()
    if complete:
        staged = read_stage(spark, stage, lines.schema)
        columns = build_panel(listing, staged, stored, store).layout.columns
    result = ps.read_store(spark, store, columns)
    if result is None:
        return spark.createDataFrame([], "CALLYMD date, CERT bigint")
    return result


def zip_folder_stream(spark: SparkSession, folder: str, store: str, out: str) -> DataFrame:
    """Export the quarters of release archives as these arrive in ``folder``.

    An archive arrives whole, so the quarters it brings are written at once. A run
    takes the archives that are new since the last one with the same ``out``, or were
    replaced, and gives the store's rows. Quarters that the store has stay as they are,
    also if a run is repeated after a failure; ``refresh_panel`` brings restated ones up to date.
    """
    from quarterlake.plans.export_jobs import build_panel
    spark.dataSource.register(ReleaseZips)
    lines = spark.readStream.format(ReleaseZips.name()).load(folder)

    def export(batch: DataFrame, epoch_id: int) -> None:
        arrived = cut_lineage(batch, "arrived_lines")
        listing = read_listing(spark, folder).join(arrived.select("archive").distinct(), "archive", "left_semi")
        build_panel(cut_lineage(listing.drop("path"), "listing"), arrived, None, store)
    _run(lines.writeStream.foreachBatch(export), f"{out}/_checkpoints/zips")
    result = ps.read_store(spark, store)
    return spark.createDataFrame([], "CALLYMD date, CERT bigint") if result is None else result


# Jobs over a data set folder -----------------------------------------------

def stream_industry_summary(spark: SparkSession, root: str) -> DataFrame:
    return industry_summary_stream(table_stream(spark, root, BANK_PANEL),
                                   work_dir(spark, "stream_industry_summary"))


def stream_deposit_hhi(spark: SparkSession, root: str) -> DataFrame:
    return deposit_hhi_stream(table_stream(spark, root, BANK_PANEL),
                              work_dir(spark, "stream_deposit_hhi"))


def stream_ownership_changes(spark: SparkSession, root: str) -> DataFrame:
    return ownership_changes_stream(table_stream(spark, root, BANK_PANEL),
                                    work_dir(spark, "stream_ownership_changes"))


def stream_guarded_append(spark: SparkSession, root: str) -> DataFrame:
    stored = read_panel(spark, root).select("CALLYMD", "CERT")
    return guarded_append_stream(table_stream(spark, root, FTS_BATCHES), stored,
                                 work_dir(spark, "stream_guarded_append"))


def stream_archive_checks(spark: SparkSession, root: str) -> DataFrame:
    return archive_checks_stream(table_stream(spark, root, RELEASE_LINES),
                                 read_table(spark, root, RELEASE_MEMBERS),
                                 work_dir(spark, "stream_archive_checks"))


def stream_panel_ingest(spark: SparkSession, root: str) -> DataFrame:
    return panel_ingest_stream(table_stream(spark, root, RELEASE_LINES),
                               read_table(spark, root, RELEASE_MEMBERS),
                               read_panel(spark, root),
                               work_dir(spark, "stream_panel_store"),
                               work_dir(spark, "stream_panel_ingest"), complete=True)
