"""Release archives as Spark tables.

A release is a set of zip archives named ``ris*.zip``. Each holds quarter
directories ``risYYMM/`` with CSV parts (``cdi``, ``stru``, ``fts``, ``rat``,
plus ``merg`` files that are never loaded). Two tables describe it:

* the listing, one row per archive entry:
  ``(archive, member_order, member, modified)``;
* the lines, one row per text line of a member:
  ``(archive, member, line_no, line binary)``; the header has the smallest
  ``line_no``.

``quarterlake.sources.archives`` produces both tables from real zip files.
Everything here is per-row Spark expressions plus two kinds of per-member
metadata (the choice of source archive and the encoding/header facts), which
are bounded by the size of the listing and are broadcast back to the lines.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quarterlake.functions.quarters import file_label, parse_report_date, quarter_from_dir
from quarterlake.functions.text import (decode_line, ends_with_cr, has_non_ascii,
                                        header_names, part_name, split_csv)
from quarterlake.session import cut_lineage

MEMBER_KEY = ("archive", "member")

# Archive names a release is read from: "ris" ... ".zip", case as written.
ARCHIVE_PREFIX = "ris"
ARCHIVE_SUFFIX = ".zip"


def archive_manifest(listing: DataFrame) -> DataFrame:
    """Every entry of the release archives with directory, file name, CSV and
    merger flags, part name and quarter end."""
    path = F.trim(F.col("member"))
    slash = F.instr(path, "/")
    dir_ = F.when(slash > 0, F.substring(path, F.lit(1), slash - 1)).otherwise(path)
    name = F.when(slash > 0, F.nullif(F.substring(path, slash + 1, F.lit(1 << 30)), F.lit("")))
    return (listing
            .where(F.col("archive").startswith(ARCHIVE_PREFIX)
                   & F.col("archive").endswith(ARCHIVE_SUFFIX))
            .select("archive", "member_order", "member",
                    dir_.alias("dir"), name.alias("name"))
            .withColumn("is_csv", F.coalesce(F.lower("name").contains("csv"), F.lit(False)))
            .withColumn("is_merger", F.lower("member").contains("merg"))
            .withColumn("part", part_name("name"))
            .withColumn("quarter_end", quarter_from_dir("dir")))


def csv_members(manifest: DataFrame) -> DataFrame:
    """CSV members of every archive, merger files left out."""
    return manifest.where(F.col("is_csv") & ~F.col("is_merger"))


def source_members(manifest: DataFrame) -> DataFrame:
    """CSV members of each quarter from the first archive by name holding it.

    Later archives holding the same quarter (restatements, repeated copies)
    are ignored, as the export does.
    """
    csv = csv_members(manifest).where(F.col("quarter_end").isNotNull())
    first = csv.groupBy("quarter_end").agg(F.min("archive").alias("archive"))
    return csv.join(F.broadcast(first), ["quarter_end", "archive"], "inner")


def quarter_sources(manifest: DataFrame) -> DataFrame:
    """Per quarter directory: the source archive and the archives ignored."""
    csv = csv_members(manifest).where(F.col("quarter_end").isNotNull())
    per = (csv.groupBy("dir", "quarter_end", "archive")
              .agg(F.count("*").alias("n_members")))
    w = Window.partitionBy("dir")
    ranked = per.withColumn("source_archive", F.min("archive").over(w))
    return (ranked.groupBy("quarter_end", "dir", "source_archive")
                  .agg(F.sort_array(F.collect_list(
                           F.when(F.col("archive") != F.col("source_archive"),
                                  F.col("archive")))).alias("ignored_archives"),
                       F.sum(F.when(F.col("archive") == F.col("source_archive"),
                                    F.col("n_members"))).cast("bigint").alias("n_members"))
                  .withColumn("file_label", file_label("quarter_end"))
                  .select("quarter_end", "dir", "source_archive", "ignored_archives",
                          "n_members", "file_label"))


def members_by_quarter(manifest: DataFrame) -> DataFrame:
    """CSV member paths of each archive grouped by directory, in archive order."""
    csv = manifest.where(F.col("is_csv"))
    return (csv.groupBy("archive", "dir", "quarter_end")
               .agg(F.sort_array(F.collect_list(F.struct("member_order", "member")))
                    .alias("_m"))
               .select("archive", "dir", "quarter_end",
                       F.transform("_m", lambda s: s["member"]).alias("members")))


def quarter_members(manifest: DataFrame, q_end) -> DataFrame:
    """Source members of one quarter, with their order and part."""
    return (source_members(manifest)
            .where(F.col("quarter_end") == F.lit(q_end).cast("date"))
            .select("archive", "member", "member_order", "part"))


def member_facts(lines: DataFrame, members: DataFrame, details: bool = False) -> DataFrame:
    """One row per member of ``members``: encoding and header facts.

    The aggregation is combined map-side, so a member with most of the lines
    still sends one partial row per input partition. It holds numbers only, which
    keeps it a hash aggregation; the header lines are looked up afterwards. Columns:
    the member's columns from ``members`` plus ``n_lines``, ``n_invalid``, ``encoding``,
    ``utf8``, ``has_cr``, ``non_ascii_lines``, ``header_no`` and ``header``
    (trimmed, upper-cased names). The line-ending and non-ASCII counts are
    only computed with ``details``.
    """
    counts = (lines.join(members.select(*MEMBER_KEY), list(MEMBER_KEY), "left_semi")
                   .groupBy(*MEMBER_KEY)
                   .agg(F.count("*").alias("n_lines"),
                        F.count_if(~F.is_valid_utf8("line")).alias("n_invalid"),
                        (F.bool_or(ends_with_cr("line")) if details
                         else F.lit(None).cast("boolean")).alias("has_cr"),
                        (F.count_if(has_non_ascii("line")) if details
                         else F.lit(None).cast("bigint")).alias("non_ascii_lines"),
                        F.min("line_no").alias("header_no")))
    stats = (lines.withColumnsRenamed({"line_no": "header_no", "line": "_header_bytes"})
                  .select(*MEMBER_KEY, "header_no", "_header_bytes")
                  .join(F.broadcast(counts), [*MEMBER_KEY, "header_no"]).dropDuplicates(list(MEMBER_KEY)))
    out = members.join(stats, list(MEMBER_KEY), "left")
    utf8 = F.coalesce(F.col("n_invalid") == 0, F.lit(True))
    return (out
            .withColumn("n_lines", F.coalesce("n_lines", F.lit(0)).cast("bigint"))
            .withColumn("n_invalid", F.coalesce("n_invalid", F.lit(0)).cast("bigint"))
            .withColumn("has_cr", F.coalesce("has_cr", F.lit(False)))
            .withColumn("non_ascii_lines", F.coalesce("non_ascii_lines", F.lit(0)).cast("bigint"))
            .withColumn("utf8", utf8)
            .withColumn("encoding", F.when(utf8, F.lit("UTF-8")).otherwise(F.lit("ISO-8859-1")))
            .withColumn("header", F.when(F.col("_header_bytes").isNotNull(), header_names(
                split_csv(decode_line("_header_bytes", "utf8")))))
            .drop("_header_bytes"))


def settled_facts(lines: DataFrame, members: DataFrame) -> DataFrame:
    """``member_facts`` computed once and kept as a table in the shared folder.

    The facts cost a pass over the lines. Every later step reads the table,
    whose size in bytes the planner knows when it chooses a join.
    """
    return cut_lineage(member_facts(lines, members), "member_facts")


def data_lines(lines: DataFrame, facts: DataFrame, extra=()) -> DataFrame:
    """Data lines (header excluded) of the members in ``facts``, decoded and split.

    ``facts`` has one row per member; the planner broadcasts it while it is
    small, so that the lines are not shuffled here. Adds ``text``, ``fields`` and the
    member's ``header`` plus any ``extra`` columns of ``facts``.
    """
    cols = ["archive", "member", "utf8", "header_no", "header", *extra]
    joined = lines.join(facts.select(*cols), list(MEMBER_KEY), "inner")
    text = decode_line("line", "utf8")
    return (joined.where(F.col("line_no") != F.col("header_no"))
                  .withColumn("text", text)
                  .withColumn("fields", split_csv("text")))


def field(name: str) -> F.Column:
    """Value of the field under header ``name`` (upper case) on a data line."""
    pos = F.array_position(F.col("header"), F.lit(name))
    return F.when(pos > 0, F.try_element_at(F.col("fields"), pos.cast("int")))


def keyed_lines(lines: DataFrame, facts: DataFrame, extra=()) -> DataFrame:
    """Data lines with ``CALLYMD`` (date) and ``CERT`` (bigint) parsed from their fields."""
    from quarterlake.functions.text import parse_bigint
    dl = data_lines(lines, facts, extra)
    return (dl.withColumn("CALLYMD", parse_report_date(field("CALLYMD")))
              .withColumn("CERT", parse_bigint(field("CERT"))))


def source_facts(listing: DataFrame, lines: DataFrame, quarters=None) -> DataFrame:
    """Member facts of the source members of every quarter, or of ``quarters``."""
    src = source_members(archive_manifest(listing))
    if quarters is not None:
        src = src.where(F.col("quarter_end").isin(list(quarters)))
    return settled_facts(lines, src)


def csv_facts(listing: DataFrame, lines: DataFrame) -> DataFrame:
    """Member facts of all release CSV members (every archive, no mergers)."""
    return settled_facts(lines, csv_members(archive_manifest(listing)))
