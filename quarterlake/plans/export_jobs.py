"""Incremental export of release quarters into a panel store.

``build_panel`` exports every pending quarter: a release quarter that is
neither in the stored history panel nor committed in the store. Quarters that
fail the date, column or key checks are reported and not written. A rerun
writes nothing, and a run interrupted at any point is finished by the next
one (``resume_panel_build``), because only committed quarters count as done.
``reexport_quarters`` rebuilds named quarters even when they are stored.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarterlake.functions.text import quote_name
from quarterlake.operators import concentration, coverage, ownership, summary
from quarterlake.operators.calendar import distinct_quarters
from quarterlake.operators.export import QuarterBuild, WideLayout, build_quarters
from quarterlake.session import cut_lineage, work_dir
from quarterlake.sources import panel_store as ps
from quarterlake.sources import release as rel
from quarterlake.sources import archives
from quarterlake.sources.results import publish, result_folder
from quarterlake.sources.tables import (RELEASE_LINES, RELEASE_MEMBERS, WIDE_LINES,
                                        WIDE_MEMBERS, read_panel, read_table)


@dataclass
class ExportResult:
    """Rows written by a run, the per-quarter check table, the layout, the
    quarters written and the facts of the members they came from."""

    written: DataFrame
    checks: DataFrame
    layout: WideLayout
    quarters: list
    facts: DataFrame | None = None


def _with_column_check(build: QuarterBuild, facts: DataFrame) -> DataFrame:
    named = F.filter("header", lambda c: c.isNotNull())  # blank fields may end a header
    dup = (facts.select("quarter_end",
                        (F.size(F.array_distinct(named)) == F.size(named)).alias("ok"))
                .groupBy("quarter_end").agg(F.bool_and("ok").alias("columns_ok")))
    return build.checks.join(dup, "quarter_end", "left").fillna(True, ["columns_ok"])


def export_quarters(listing: DataFrame, lines: DataFrame, store: str,
                    quarters: list[dt.date],
                    layout_quarters: list[dt.date] | None = None,
                    facts: DataFrame | None = None) -> ExportResult:
    """Build the given release quarters, write those that pass, report the rest.

    Their members are those of ``facts``, by default each quarter's in the first
    archive that has it.

    Columns and their types are settled over ``layout_quarters`` (default:
    ``quarters``), so that runs writing different quarters of one release
    write the same columns with the same types.
    """
    spark = lines.sparkSession
    if not quarters:
        return _nothing_to_export(spark, store)
    if facts is None:
        facts = rel.source_facts(listing, lines)
    pfacts = facts.where(F.col("quarter_end").isin(quarters))
    typed = facts.where(F.col("quarter_end").isin(layout_quarters or quarters))
    build = build_quarters(lines, pfacts, order_facts=facts, layout_facts=typed)
    checks = _with_column_check(build, pfacts)
    check_rows = checks.collect()
    ok = sorted(r["quarter_end"] for r in check_rows
                if r["single_date"] and r["date_matches"] and r["keys_ok"] and r["columns_ok"])
    refused = [r["quarter_end"] for r in check_rows if r["quarter_end"] not in set(ok)]
    checks_df = spark.createDataFrame(check_rows, checks.schema) if check_rows \
        else checks.limit(0)
    # Rows are selected by the quarter whose files they came from: a stray line
    # dated another quarter must never land in that other quarter's partition.
    rows = build.rows.where(F.col("quarter_end").isin(ok)).drop("quarter_end")
    # A passing quarter has one row per distinct bank of its members.
    counts = {r["quarter_end"]: r["n_banks"] for r in check_rows}
    run_id = ps.write_quarters(rows, store, ok, counts)
    if refused:
        ps.report_refused(checks_df.where(F.col("quarter_end").isin(refused)), store, run_id)
    written = ps.read_store(spark, store, build.layout.columns, ok)
    if written is None:
        written = spark.createDataFrame([], build.layout.schema_ddl())
    return ExportResult(written, checks_df, build.layout, ok,
                        pfacts.where(F.col("quarter_end").isin(ok)))


def _nothing_to_export(spark: SparkSession, store: str) -> ExportResult:
    """Result of a run with no quarter to build: the store's layout, no rows."""
    stored = ps.read_store(spark, store)
    if stored is not None:
        cols = tuple(c for c in stored.columns if c not in ("CALLYMD", "CERT"))
        layout = WideLayout(cols, tuple(stored.schema[c].dataType.simpleString() for c in cols))
        empty = spark.createDataFrame([], stored.schema)
    else:
        layout = WideLayout((), ())
        empty = spark.createDataFrame([], layout.schema_ddl())
    checks = spark.createDataFrame(
        [], "quarter_end date, source_archive string, n_members bigint, n_banks bigint, "
            "single_date boolean, date_matches boolean, keys_ok boolean, columns_ok boolean")
    return ExportResult(empty, checks, layout, [])


def unstored_quarters(listing: DataFrame, stored: DataFrame | None) -> list[dt.date]:
    """Release quarters that the history panel lacks, exported or not."""
    src = rel.source_members(rel.archive_manifest(listing))
    done = set(distinct_quarters(stored)) if stored is not None else set()
    return [q for q in distinct_quarters(src, "quarter_end") if q not in done]


def pending_release_quarters(listing: DataFrame, stored: DataFrame | None,
                             store: str) -> list[dt.date]:
    """Release quarters neither in the history panel nor committed in the store."""
    done = set(ps.committed_quarters(listing.sparkSession, store))
    return [q for q in unstored_quarters(listing, stored) if q not in done]


def build_panel(listing: DataFrame, lines: DataFrame, stored: DataFrame | None,
                store: str) -> ExportResult:
    """Export every pending quarter into the store; see the module docstring.

    ``stored`` is the history panel, or None for a first export. Types come
    from all release quarters that it lacks, also those that an earlier run
    committed, so they do not depend on where that run stopped.
    """
    lacking = unstored_quarters(listing, stored)
    done = set(ps.committed_quarters(listing.sparkSession, store))
    return export_quarters(listing, lines, store, [q for q in lacking if q not in done], lacking)


def resume_panel_build(listing: DataFrame, lines: DataFrame, stored: DataFrame | None,
                       store: str) -> DataFrame:
    """Finish an interrupted export; return every committed row of the store.

    Committed quarters are kept, partial ones are rebuilt, so the store ends
    as one uninterrupted ``build_panel`` run would leave it.
    """
    result = build_panel(listing, lines, stored, store)
    out = ps.read_store(lines.sparkSession, store, result.layout.columns)
    return result.written if out is None else out


def reexport_quarters(listing: DataFrame, lines: DataFrame, store: str,
                      quarters: list[dt.date]) -> ExportResult:
    """Rebuild named quarters from the release and replace their stored rows.

    A quarter that fails the checks, or has no release member, keeps its
    stored rows and is reported; other quarters are never touched.
    """
    spark = lines.sparkSession
    src = rel.source_members(rel.archive_manifest(listing))
    have = set(distinct_quarters(src, "quarter_end"))
    present = [q for q in quarters if q in have]
    result = export_quarters(listing, lines, store, present)
    missing = [q for q in quarters if q not in have]
    if missing:
        empty = spark.createDataFrame([(q,) for q in missing], "quarter_end date")
        ps.report_refused(empty, store, "missing-members")
    return result


# Jobs over a data set folder -------------------------------------------------

def _release(spark: SparkSession, root: str):
    return read_table(spark, root, RELEASE_MEMBERS), read_table(spark, root, RELEASE_LINES)


def build_panel_job(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """Export the folder's pending release quarters; return the rows written."""
    listing, lines = _release(spark, root)
    store = store or work_dir(spark, "panel_store")
    return build_panel(listing, lines, read_panel(spark, root), store).written


def export_zip_folder(spark: SparkSession, folder: str, store: str) -> ExportResult:
    """Export the quarters of a folder of release zip files that ``store`` lacks.

    The first run creates the store. Members are inflated once, and not at all
    when no quarter is pending.
    """
    listing = cut_lineage(archives.read_listing(spark, folder), "listing")
    lines = archives.read_lines(listing, rel.source_members(rel.archive_manifest(listing)))
    if pending_release_quarters(listing, None, store):
        lines = cut_lineage(lines, "release_lines")
    return build_panel(listing, lines, None, store)


def wide_panel_build(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """Export the folder's wide release into a new panel and profile, per
    quarter, every column that a written quarter's members brought."""
    result = build_panel(read_table(spark, root, WIDE_MEMBERS),
                         read_table(spark, root, WIDE_LINES), None,
                         store or work_dir(spark, "wide_panel"))
    if result.facts is None:
        return coverage.column_profile(result.written)
    brought = {r[0] for r in result.facts.select(F.explode("header")).distinct().collect()}
    return coverage.column_profile(result.written.select(
        "CALLYMD", "CERT", *[quote_name(c) for c in result.layout.columns if c in brought]))


def extended_panel(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """The stored panel plus the quarters a new export adds, one type per column."""
    listing, lines = _release(spark, root)
    store = store or work_dir(spark, "panel_store")
    stored = read_panel(spark, root)
    result = build_panel(listing, lines, stored, store)
    new = ps.read_store(spark, store, result.layout.columns)
    return ps.widen_union(stored, new)


def industry_summary_extended(spark: SparkSession, root: str) -> DataFrame:
    return summary.industry_summary(extended_panel(spark, root))


def deposit_hhi_extended(spark: SparkSession, root: str) -> DataFrame:
    return concentration.deposit_hhi(extended_panel(spark, root))


def ownership_changes_extended(spark: SparkSession, root: str) -> DataFrame:
    name = "ownership_changes_extended"
    changes = ownership.ownership_changes(extended_panel(spark, root))
    return publish(changes, result_folder(spark, name), name).orderBy("CALLYMD", "CERT")


def archive_quality(listing: DataFrame, lines: DataFrame, stored: DataFrame) -> DataFrame:
    """One line per release quarter: pending or not, the three checks, and
    whether the quarter can be written (pending and passing all checks)."""
    from quarterlake.operators.export import keyed_rows, quarter_checks
    facts = rel.source_facts(listing, lines)
    checks = quarter_checks(keyed_rows(lines, facts), facts)
    stored_q = (stored.select(F.col("CALLYMD").alias("quarter_end")).distinct()
                      .withColumn("_stored", F.lit(True)))
    out = checks.join(stored_q, "quarter_end", "left")
    pending = F.col("_stored").isNull()
    return out.select("quarter_end", "source_archive", "n_members", "n_banks",
                      "single_date", "date_matches", "keys_ok", pending.alias("pending"),
                      (F.col("single_date") & F.col("date_matches") & F.col("keys_ok")
                       & pending).alias("writable"))


def archive_quality_report(spark: SparkSession, root: str) -> DataFrame:
    listing, lines = _release(spark, root)
    return archive_quality(listing, lines, read_panel(spark, root))


def _not_yet_in(path: str, members: DataFrame) -> DataFrame:
    """The members of which the table at ``path`` (if there is one) has no row."""
    stored = ps.read_or_none(members.sparkSession, path)
    if stored is None:
        return members
    held = cut_lineage(stored.select("archive", "member").distinct(), "stored_members")
    return members.join(held, ["archive", "member"], "left_anti")


def export_part_tables(listing: DataFrame, lines: DataFrame, out: str) -> DataFrame:
    """Append every release member to its part's table under ``out/<part>``.

    Tables are created when first needed and hold the union of the columns
    their members brought (null where a member lacked one). Members are judged
    against the keys stored by earlier runs, so no key is stored twice, in
    whatever order archives arrive. Refused and rejected members are written to
    ``out/_reports``, once. Returns one row per stored row: part, key and the
    member it came from.
    """
    from quarterlake.operators import part_tables as pt
    spark = lines.sparkSession

    def stored_keys():
        keys = None
        for part in pt.ALLOWED_PARTS:
            table = ps.read_or_none(spark, f"{out}/{part}")
            if table is not None:
                rows = table.select(F.lit(part).alias("part"), "CALLYMD", "CERT", "archive", "member")
                keys = rows if keys is None else keys.unionByName(rows)
        return keys

    outcomes, facts = pt.member_outcomes(listing, lines, stored_keys())
    outcomes = cut_lineage(outcomes, "member_outcomes")
    taken = outcomes.where(F.col("outcome") == "appended").select("archive", "member")
    facts = facts.join(taken, ["archive", "member"], "left_semi")
    for part in sorted(r[0] for r in facts.select("part").distinct().collect()):
        pt.part_rows(lines, facts.where(F.col("part") == part), part).write.mode("append").parquet(f"{out}/{part}")
    _not_yet_in(f"{out}/_reports", outcomes.where(F.col("outcome").isin("refused", "rejected"))) \
        .write.mode("append").parquet(f"{out}/_reports")
    stored = stored_keys()
    if stored is None:
        return spark.createDataFrame(
            [], "part string, CALLYMD date, CERT bigint, archive string, member string")
    return stored


def export_part_tables_job(spark: SparkSession, root: str) -> DataFrame:
    listing, lines = _release(spark, root)
    return export_part_tables(listing, lines, work_dir(spark, "part_tables"))
