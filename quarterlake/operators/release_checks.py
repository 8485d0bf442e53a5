"""Header catalog, encodings, type inference and data checks on release files.

All operators take the listing and lines tables of a release (see
``quarterlake.sources.release``) and return DataFrames. Checks return their
violations: an empty result means the check passes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarterlake.functions.text import is_bigint_text, is_decimal_text
from quarterlake.sources import release as rel

KEY_NAMES = ("CALLYMD", "CERT")


def member_encodings(listing: DataFrame, lines: DataFrame) -> DataFrame:
    """Encoding of every CSV member (mergers included), settled over all its
    lines, with line-ending and non-ASCII facts."""
    members = rel.archive_manifest(listing).where(F.col("is_csv"))
    facts = rel.member_facts(lines, members.select("archive", "member"), details=True)
    return facts.select("archive", "member", "encoding", "n_lines", "n_invalid",
                        "has_cr", "non_ascii_lines")


def parse_member_lines(listing: DataFrame, lines: DataFrame) -> DataFrame:
    """Every data line of the release CSV members split into text fields."""
    facts = rel.csv_facts(listing, lines)
    dl = rel.data_lines(lines, facts)
    return dl.select("archive", "member", "line_no", "fields",
                     F.size("fields").alias("n_fields"),
                     F.size("header").alias("header_fields"))


def _header_columns(facts: DataFrame) -> DataFrame:
    return facts.select("archive", "member", "member_order", "quarter_end", "part",
                        F.posexplode("header").alias("pos", "column"))


def column_catalog(listing: DataFrame, lines: DataFrame) -> DataFrame:
    """One row per header field of every release CSV member."""
    facts = rel.csv_facts(listing, lines)
    return _header_columns(facts).select(
        "archive", "member", "quarter_end", "part",
        (F.col("pos") + 1).cast("int").alias("position"), "column")


def first_column_wins(listing: DataFrame, lines: DataFrame) -> DataFrame:
    """For each quarter and non-key column, the member whose copy the export keeps."""
    return first_column_winners(rel.source_facts(listing, lines))


def first_column_winners(facts: DataFrame) -> DataFrame:
    cols = (_header_columns(facts)
            .where(F.col("column").isNotNull() & ~F.col("column").isin(*KEY_NAMES))
            .select("quarter_end", "column", "member", "member_order").distinct())
    g = (cols.groupBy("quarter_end", "column")
             .agg(F.min_by("member", "member_order").alias("member"),
                  F.count("*").alias("n_members"),
                  F.sort_array(F.collect_list(F.struct("member_order", "member"))).alias("_all")))
    return g.select("quarter_end", "column", "member", "n_members",
                    F.transform(F.filter("_all", lambda s: s["member"] != F.col("member")),
                                lambda s: s["member"]).alias("dropped"))


def check_unique_columns(listing: DataFrame, lines: DataFrame) -> DataFrame:
    """Column names a single header repeats; they would stay doubled after the
    first-listed copy of each name is kept."""
    facts = rel.source_facts(listing, lines)
    return (_header_columns(facts)
            .groupBy("quarter_end", "member", "column")
            .agg(F.count("*").alias("n"))
            .where(F.col("n") > 1))


def column_drift(listing: DataFrame, lines: DataFrame) -> DataFrame:
    """When each variable first and last appears, the quarters lacking it in
    between, and the parts that carry it."""
    facts = rel.source_facts(listing, lines)
    quarters = sorted(r[0] for r in facts.select("quarter_end").distinct().collect())
    cols = (_header_columns(facts)
            .where(F.col("column").isNotNull() & ~F.col("column").isin(*KEY_NAMES)))
    g = (cols.groupBy("column")
             .agg(F.min("quarter_end").alias("first_quarter"),
                  F.max("quarter_end").alias("last_quarter"),
                  F.count_distinct("quarter_end").alias("n_quarters"),
                  F.collect_set("quarter_end").alias("_qs"),
                  F.sort_array(F.collect_set("part")).alias("parts")))
    all_q = F.array(*[F.lit(q) for q in quarters]) if quarters else F.array().cast("array<date>")
    missing = F.filter(all_q, lambda q: (q > F.col("first_quarter"))
                       & (q < F.col("last_quarter")) & ~F.array_contains(F.col("_qs"), q))
    return g.select("column", "first_quarter", "last_quarter", "n_quarters",
                    missing.alias("missing_quarters"), "parts")


def value_stats(facts: DataFrame, lines: DataFrame) -> DataFrame:
    """What each member's values of a column allow as its type.

    One row per member and header name: whether all values read as whole
    numbers (``_b``) or decimals (``_d``; both null without values),
    ``n_values`` and ``n_null``. Values are counted by position first, so that
    work on a line grows with its fields alone; names are attached to the
    counts. Fields beyond a line's end are null, those beyond the header are
    dropped.
    """
    v = F.col("value")
    fields = (rel.data_lines(lines, facts)
                 .select("archive", "member", F.posexplode("fields").alias("pos", "value"))
                 .groupBy("archive", "member", "pos")
                 .agg(F.bool_and(F.when(v.isNotNull(), is_bigint_text(v))).alias("_b"),
                      F.bool_and(F.when(v.isNotNull(), is_decimal_text(v))).alias("_d"),
                      F.count("value").alias("n_values")))
    names = (facts.select("quarter_end", "archive", "member", "n_lines",
                          F.posexplode("header").alias("pos", "column"))
                  .where(F.col("column").isNotNull()))
    n_values = F.coalesce("n_values", F.lit(0))
    return (names.join(fields, ["archive", "member", "pos"], "left")
                 .select("quarter_end", "archive", "member", "column", "_b", "_d",
                         n_values.alias("n_values"),
                         (F.col("n_lines") - 1 - n_values).alias("n_null")))


def _type_of(all_bigint, all_decimal, column) -> F.Column:
    return (F.when(column == "CALLYMD", F.lit("date"))
             .when(all_bigint, F.lit("bigint"))
             .when(all_decimal, F.lit("double"))
             .otherwise(F.lit("string")))


def _typing_aggs():
    return (F.coalesce(F.bool_and("_b"), F.lit(True)).alias("_b"),
            F.coalesce(F.bool_and("_d"), F.lit(True)).alias("_d"),
            F.sum("n_values").alias("n_values"), F.sum("n_null").alias("n_null"))


def infer_column_types(listing: DataFrame, lines: DataFrame) -> DataFrame:
    """One type per release variable from all its values over all quarters."""
    return column_types(value_stats(rel.source_facts(listing, lines), lines))


def column_types(stats: DataFrame) -> DataFrame:
    """Type per column from its ``value_stats``: date for the report date,
    else bigint, double or string, whichever holds every non-null value."""
    g = stats.groupBy("column").agg(*_typing_aggs())
    return g.select("column", _type_of(F.col("_b"), F.col("_d"), F.col("column")).alias("type"),
                    "n_values", "n_null")


def type_drift(listing: DataFrame, lines: DataFrame) -> DataFrame:
    """Variables whose values in some quarter would type them differently
    than the type fixed over all quarters."""
    stats = value_stats(rel.source_facts(listing, lines), lines)
    per_q = (stats.groupBy("column", "quarter_end").agg(*_typing_aggs())
                  .where(F.col("n_values") > 0))
    overall = (per_q.groupBy("column")
                    .agg(F.bool_and("_b").alias("_ob"), F.bool_and("_d").alias("_od")))
    out = per_q.join(overall, "column")
    return (out.select("column", "quarter_end",
                       _type_of(F.col("_b"), F.col("_d"), F.col("column")).alias("quarter_type"),
                       _type_of(F.col("_ob"), F.col("_od"), F.col("column")).alias("overall_type"))
               .where(F.col("quarter_type") != F.col("overall_type")))


def keyed_source_lines(listing: DataFrame, lines: DataFrame) -> DataFrame:
    """Data lines of every quarter's source members with parsed key fields."""
    facts = rel.source_facts(listing, lines)
    return rel.keyed_lines(lines, facts, extra=("quarter_end", "part", "member_order"))


def report_dates_by_quarter(listing: DataFrame, lines: DataFrame) -> DataFrame:
    """Report dates written inside each quarter's files against its directory."""
    kl = keyed_source_lines(listing, lines)
    return (kl.groupBy("quarter_end", "CALLYMD").agg(F.count("*").alias("n_rows"))
              .select("quarter_end", "CALLYMD", "n_rows",
                      F.coalesce(F.col("CALLYMD") == F.col("quarter_end"), F.lit(False))
                      .alias("matches_path")))


def check_single_date(listing: DataFrame, lines: DataFrame) -> DataFrame:
    """Quarters whose data lines hold more than one report date (null counted)."""
    return single_date_violations(keyed_source_lines(listing, lines))


def single_date_violations(keyed: DataFrame) -> DataFrame:
    per = keyed.select("quarter_end", "CALLYMD").distinct()
    g = (per.groupBy("quarter_end")
            .agg(F.count("*").alias("n_dates"),
                 F.sort_array(F.collect_list("CALLYMD")).alias("dates")))
    return g.where(F.col("n_dates") > 1)


def check_date_matches_path(listing: DataFrame, lines: DataFrame) -> DataFrame:
    """Data lines whose report date is missing or differs from their directory's quarter."""
    kl = keyed_source_lines(listing, lines)
    return (kl.where(~F.coalesce(F.col("CALLYMD") == F.col("quarter_end"), F.lit(False)))
              .select("quarter_end", "archive", "member", "line_no", "CALLYMD"))


#: Lines whose keys one task counts.
TASK_LINES = 250_000


def lines_per_key(keyed: DataFrame, facts: DataFrame, key, task_lines: int = TASK_LINES) -> DataFrame:
    """``key`` and ``n``, how many of the keyed lines of the members in ``facts`` have it.

    Nearly every line has a key of its own, so a count ahead of the shuffle would save
    nothing and hold all keys of a file split. Tasks get about ``task_lines`` lines each by
    key. ``key`` includes the member, so lines without a bank are at most a member's in a task.
    """
    n_lines = facts.agg(F.sum("n_lines")).first()[0] or 0
    return (keyed.select(*key).repartition(1 + n_lines // task_lines, *key)
                 .groupBy(*key).agg(F.count("*").alias("n")))


def check_archive_keys(listing: DataFrame, lines: DataFrame) -> DataFrame:
    """Keys repeated within a member, or with a missing part."""
    return key_violations(keyed_source_lines(listing, lines))


def key_violations(keyed: DataFrame) -> DataFrame:
    g = (keyed.groupBy("quarter_end", "archive", "member", "CALLYMD", "CERT")
              .agg(F.count("*").alias("n")))
    return g.where((F.col("n") > 1) | F.col("CALLYMD").isNull() | F.col("CERT").isNull())


PARTS = ("cdi", "stru", "fts", "rat")


def part_alignment(listing: DataFrame, lines: DataFrame) -> DataFrame:
    """For each quarter and bank key, which parts carry it and whether all do."""
    facts = rel.source_facts(listing, lines)
    n_members = facts.groupBy("quarter_end").agg(F.count("*").alias("_nm"))
    kl = rel.keyed_lines(lines, facts, extra=("quarter_end", "part"))
    g = (kl.where(F.col("CALLYMD").isNotNull() & F.col("CERT").isNotNull())
           .groupBy("quarter_end", "CALLYMD", "CERT")
           .agg(*[F.bool_or(F.col("part") == p).alias(f"in_{p}") for p in PARTS],
                F.count_distinct("member").alias("_k")))
    out = g.join(F.broadcast(n_members), "quarter_end", "left")
    return out.select("quarter_end", "CALLYMD", "CERT",
                      *[F.coalesce(F.col(f"in_{p}"), F.lit(False)).alias(f"in_{p}") for p in PARTS],
                      (F.col("_k") == F.col("_nm")).alias("in_all"))
