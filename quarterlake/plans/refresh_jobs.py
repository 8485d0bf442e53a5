"""Keep a panel store up to date, and its history, as restated archives arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarterlake.operators import versions
from quarterlake.operators.calendar import distinct_quarters
from quarterlake.plans.export_jobs import ExportResult, export_quarters
from quarterlake.session import cut_lineage
from quarterlake.sources import panel_store as ps
from quarterlake.sources import release as rel
from quarterlake.sources.tables import RELEASE_LINES, RELEASE_MEMBERS, read_table

#: Table beside a store's data: what the members of each written quarter said.
DIGESTS = "_digests"


def remember_members(digests: DataFrame, store: str) -> None:
    """Log what the members said from which the store's quarters were just written."""
    digests.withColumn("noted_at", F.current_timestamp()).write.mode("append").parquet(f"{store}/{DIGESTS}")


def remember_export(listing: DataFrame, lines: DataFrame, store: str) -> None:
    """Log the members of an export that took each quarter from its first archive."""
    members = rel.source_members(rel.archive_manifest(listing)).withColumn("path", F.lower(F.trim("member")))
    written = ps.committed_quarters(lines.sparkSession, store)
    remember_members(versions.member_digests(lines, members.where(F.col("quarter_end").isin(written))), store)


def changed_quarters(digests: DataFrame, store: str) -> list:
    """Quarters with a member that is new or says something else than when they were written."""
    noted = ps.read_or_none(digests.sparkSession, f"{store}/{DIGESTS}")
    if noted is None:
        return distinct_quarters(digests, "quarter_end")
    newest = noted.withColumn("last", F.max("noted_at").over(Window.partitionBy("quarter_end"))).where("noted_at = last")
    return distinct_quarters(digests.join(newest, ["quarter_end", "path", "digest"], "left_anti"), "quarter_end")


def refresh_panel(listing: DataFrame, lines: DataFrame, store: str) -> ExportResult:
    """Rebuild the quarters whose newest files differ from those they were written from.

    Their rows are replaced as a whole; other quarters aren't written. A quarter that fails
    a check keeps its rows and is reported, and tried again by the next run.
    """
    members = cut_lineage(versions.counting_copies(versions.member_copies(listing)), "counting_copies")
    digests = cut_lineage(versions.member_digests(lines, members), "member_digests")
    changed = changed_quarters(digests, store)
    result = export_quarters(listing, lines, store, changed, facts=rel.settled_facts(lines, members) if changed else None)
    if result.quarters:
        remember_members(digests.where(F.col("quarter_end").isin(result.quarters)), store)
    return result


def refreshed_rows(spark: SparkSession, store: str, result: ExportResult) -> DataFrame:
    """Rows of the quarters just written, with every column of the store."""
    return ps.read_store(spark, store).where(F.col("CALLYMD").isin(result.quarters))


def panel_versions(spark: SparkSession, root: str) -> DataFrame:
    """Every version of the released figures, with the time in which it was the newest."""
    return versions.panel_versions(read_table(spark, root, RELEASE_MEMBERS), read_table(spark, root, RELEASE_LINES))
