"""Jobs over a release: listing, header catalog, encodings, types and checks.

Each job takes a session and a data set folder holding ``release_members``
(the archive listing), ``release_lines`` (raw member lines) and, where
needed, ``bank_panel`` (the stored panel).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarterlake.functions.quarters import file_label
from quarterlake.operators import release_checks as rc
from quarterlake.operators import restatements
from quarterlake.operators.calendar import panel_quarters
from quarterlake.session import work_dir
from quarterlake.sources import release as rel
from quarterlake.sources.results import publish, result_folder
from quarterlake.sources.tables import (RELEASE_LINES, RELEASE_MEMBERS, read_panel,
                                        read_table)

# Quarter the member-selection report looks at by default.
DEFAULT_QUARTER = dt.date(2021, 12, 31)


def _listing(spark, root):
    return read_table(spark, root, RELEASE_MEMBERS)


def _lines(spark, root):
    return read_table(spark, root, RELEASE_LINES)


def archive_manifest(spark: SparkSession, root: str) -> DataFrame:
    return rel.archive_manifest(_listing(spark, root))


def quarter_sources(spark: SparkSession, root: str) -> DataFrame:
    return rel.quarter_sources(rel.archive_manifest(_listing(spark, root)))


def quarter_members(spark: SparkSession, root: str, q_end=DEFAULT_QUARTER) -> DataFrame:
    return rel.quarter_members(rel.archive_manifest(_listing(spark, root)), q_end)


def restated_values(spark: SparkSession, root: str) -> DataFrame:
    """Values that later archives change in members an earlier one holds too.

    Keys that could not be compared are published as the view ``unmatched_keys``.
    """
    matched = restatements.matched_copies(_listing(spark, root), _lines(spark, root))
    publish(restatements.unmatched_keys(matched), result_folder(spark, "unmatched_keys"), "unmatched_keys")
    return restatements.restated_values(matched)


def members_by_quarter(spark: SparkSession, root: str) -> DataFrame:
    return rel.members_by_quarter(rel.archive_manifest(_listing(spark, root)))


def pending_quarters(spark: SparkSession, root: str) -> DataFrame:
    """Release quarters the stored panel lacks, with their source archive."""
    return pending_release_quarters(_listing(spark, root), read_panel(spark, root))


def pending_release_quarters(listing: DataFrame, panel: DataFrame) -> DataFrame:
    src = rel.source_members(rel.archive_manifest(listing))
    quarters = src.groupBy("quarter_end").agg(F.min("archive").alias("source_archive"))
    stored = panel_quarters(panel).select(F.col("q").alias("quarter_end"))
    return (quarters.join(stored, "quarter_end", "left_anti")
                    .select("quarter_end", "source_archive",
                            file_label("quarter_end").alias("file_label")))


def member_encodings(spark: SparkSession, root: str) -> DataFrame:
    return rc.member_encodings(_listing(spark, root), _lines(spark, root))


def parse_member_lines(spark: SparkSession, root: str) -> DataFrame:
    return rc.parse_member_lines(_listing(spark, root), _lines(spark, root))


def column_catalog(spark: SparkSession, root: str) -> DataFrame:
    return rc.column_catalog(_listing(spark, root), _lines(spark, root))


def first_column_wins(spark: SparkSession, root: str) -> DataFrame:
    return rc.first_column_wins(_listing(spark, root), _lines(spark, root))


def check_unique_columns(spark: SparkSession, root: str) -> DataFrame:
    return rc.check_unique_columns(_listing(spark, root), _lines(spark, root))


def column_drift(spark: SparkSession, root: str) -> DataFrame:
    return rc.column_drift(_listing(spark, root), _lines(spark, root))


def infer_column_types(spark: SparkSession, root: str) -> DataFrame:
    return rc.infer_column_types(_listing(spark, root), _lines(spark, root))


def type_drift(spark: SparkSession, root: str) -> DataFrame:
    return rc.type_drift(_listing(spark, root), _lines(spark, root))


def report_dates_by_quarter(spark: SparkSession, root: str) -> DataFrame:
    return rc.report_dates_by_quarter(_listing(spark, root), _lines(spark, root))


def check_single_date(spark: SparkSession, root: str) -> DataFrame:
    return rc.check_single_date(_listing(spark, root), _lines(spark, root))


def check_date_matches_path(spark: SparkSession, root: str) -> DataFrame:
    return rc.check_date_matches_path(_listing(spark, root), _lines(spark, root))


def check_archive_keys(spark: SparkSession, root: str) -> DataFrame:
    return rc.check_archive_keys(_listing(spark, root), _lines(spark, root))


def part_alignment(spark: SparkSession, root: str) -> DataFrame:
    return rc.part_alignment(_listing(spark, root), _lines(spark, root))


# Reference SQL (DuckDB, tables as views named after them) for the listing
# reports. ``_MANIFEST`` restates the manifest rules in SQL.

_MANIFEST = r"""
  WITH m0 AS (
    SELECT archive, member_order, member, trim(member) AS p FROM release_members
    WHERE starts_with(archive, 'ris') AND ends_with(archive, '.zip')),
  m1 AS (
    SELECT archive, member_order, member,
           CASE WHEN strpos(p, '/') > 0 THEN substr(p, 1, strpos(p, '/') - 1) ELSE p END AS dir,
           CASE WHEN strpos(p, '/') > 0 THEN NULLIF(substr(p, strpos(p, '/') + 1), '') END AS name
    FROM m0),
  manifest AS (
    SELECT archive, member_order, member, dir, name,
           COALESCE(contains(lower(name), 'csv'), FALSE) AS is_csv,
           contains(lower(member), 'merg') AS is_merger,
           NULLIF(lower(regexp_extract(name, '(?i)([a-z]+)[0-9]+\.csv$', 1)), '') AS part,
           CASE WHEN regexp_full_match(dir, 'ris[0-9]{4}')
                 AND CAST(substr(dir, 6, 2) AS INTEGER) BETWEEN 1 AND 12
                THEN last_day(make_date(
                       CASE WHEN CAST(substr(dir, 4, 2) AS INTEGER) >= 69
                            THEN 1900 + CAST(substr(dir, 4, 2) AS INTEGER)
                            ELSE 2000 + CAST(substr(dir, 4, 2) AS INTEGER) END,
                       ((CAST(substr(dir, 6, 2) AS INTEGER) - 1) // 3) * 3 + 3, 1)) END
             AS quarter_end
    FROM m1),
  csv AS (SELECT * FROM manifest WHERE is_csv AND NOT is_merger AND quarter_end IS NOT NULL),
  src AS (SELECT quarter_end, MIN(archive) AS source_archive FROM csv GROUP BY quarter_end)"""

ARCHIVE_MANIFEST_SQL = _MANIFEST + """
SELECT archive, member_order, member, dir, name, is_csv, is_merger, part, quarter_end
FROM manifest
"""

QUARTER_SOURCES_SQL = _MANIFEST + """
, per AS (SELECT dir, quarter_end, archive, COUNT(*) AS n FROM csv
          GROUP BY dir, quarter_end, archive),
d AS (SELECT dir, MIN(archive) AS source_archive FROM per GROUP BY dir)
SELECT per.quarter_end, per.dir, d.source_archive,
       COALESCE(list(per.archive ORDER BY per.archive)
                FILTER (WHERE per.archive <> d.source_archive), []) AS ignored_archives,
       CAST(SUM(per.n) FILTER (WHERE per.archive = d.source_archive) AS BIGINT) AS n_members,
       'ris_' || strftime(per.quarter_end, '%Y%m') AS file_label
FROM per JOIN d ON per.dir = d.dir
GROUP BY per.quarter_end, per.dir, d.source_archive
"""

QUARTER_MEMBERS_SQL = _MANIFEST + """
SELECT c.archive, c.member, c.member_order, c.part
FROM csv c JOIN src s ON c.quarter_end = s.quarter_end AND c.archive = s.source_archive
WHERE c.quarter_end = DATE '2021-12-31'
"""

MEMBERS_BY_QUARTER_SQL = _MANIFEST + """
SELECT archive, dir, quarter_end, list(member ORDER BY member_order) AS members
FROM manifest WHERE is_csv GROUP BY archive, dir, quarter_end
"""

PENDING_QUARTERS_SQL = _MANIFEST + """
SELECT s.quarter_end, s.source_archive, 'ris_' || strftime(s.quarter_end, '%Y%m') AS file_label
FROM src s WHERE NOT EXISTS (SELECT 1 FROM bank_panel b WHERE b.CALLYMD = s.quarter_end)
"""
