"""Which copies of the release files count at a time, and what the panel was then.

Archives can hold later copies of a member. A copy counts from its time stamp on,
until a later one of the same path does (paths compare in any case; of copies with
equal times the one in the last archive by name counts).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quarterlake.functions.text import ends_with_cr
from quarterlake.operators.export import WideLayout, align, keyed_rows, quarter_checks
from quarterlake.session import cut_lineage
from quarterlake.sources import release as rel

FIGURES = {"ASSET": "bigint", "DEPDOM": "bigint", "EQ": "bigint", "NETINC": "double"}


def member_copies(listing: DataFrame) -> DataFrame:
    """CSV members of all release archives with their time stamp and ``path``."""
    times = listing.groupBy("archive", "member").agg(F.max("modified").alias("modified"))
    csv = rel.csv_members(rel.archive_manifest(listing)).where("quarter_end is not null")
    return (csv.dropDuplicates(["archive", "member"]).join(times, ["archive", "member"])
               .withColumn("path", F.lower(F.trim("member"))))


def counting_copies(copies: DataFrame) -> DataFrame:
    """The copies that count once all have arrived. ``member_order`` becomes their
    order in the quarter: by archive name, then by place in the archive."""
    newest = Window.partitionBy("quarter_end", "path").orderBy(
        F.desc("modified"), F.desc("archive"), F.desc("member_order"), "member")
    order = Window.partitionBy("quarter_end").orderBy("archive", "member_order", "member")
    return (copies.withColumn("newest", F.row_number().over(newest)).where("newest = 1").drop("newest")
                  .withColumn("member_order", F.row_number().over(order)))


def quarter_states(copies: DataFrame) -> DataFrame:
    """``(quarter_end, version, known_from, known_until)``: a row for each time at
    which a copy of one of the quarter's members appears."""
    by_time = Window.partitionBy("quarter_end").orderBy("known_from")
    return (copies.select("quarter_end", F.col("modified").alias("known_from")).distinct()
                  .withColumn("version", F.row_number().over(by_time))
                  .withColumn("known_until", F.lead("known_from").over(by_time)))


def checked_figures(lines: DataFrame, facts: DataFrame, figures=FIGURES) -> DataFrame:
    """Rows of the quarters that pass the export's checks, with the given columns."""
    named = F.filter("header", lambda c: c.isNotNull())
    named_once = facts.groupBy("quarter_end").agg(F.bool_and(
        F.size(F.array_distinct(named)) == F.size(named)).alias("columns_ok"))
    good = (quarter_checks(keyed_rows(lines, facts), facts).join(named_once, "quarter_end")
            .where("single_date and date_matches and keys_ok and columns_ok").select("quarter_end"))
    return align(lines, facts, WideLayout(tuple(figures), tuple(figures.values()))).join(good, "quarter_end", "left_semi")


def panel_versions(listing: DataFrame, lines: DataFrame) -> DataFrame:
    """Each bank's figures in every quarter, with the period in which they were known so.

    The first states of all quarters are built together, then the second ones of those
    that have one, and so on: as many builds as one quarter has states. Periods that
    follow each other with the same figures are one.
    """
    copies = cut_lineage(member_copies(listing), "member_copies")
    states = cut_lineage(quarter_states(copies), "quarter_states")
    facts = rel.settled_facts(lines, copies)
    built = None
    for version in range(1, (states.agg(F.max("version")).first()[0] or 0) + 1):
        state = states.where(F.col("version") == version)
        then = facts.join(state, "quarter_end").where("modified <= known_from")
        rows = checked_figures(lines, cut_lineage(counting_copies(then), "counting_copies"))
        rows = cut_lineage(rows.join(state, "quarter_end").drop("quarter_end"), "panel_version")
        built = rows if built is None else built.unionByName(rows)
    if built is None:
        return lines.sparkSession.createDataFrame([], "CALLYMD date, CERT bigint, known_from timestamp_ntz, known_until "
                                                      "timestamp_ntz, ASSET bigint, DEPDOM bigint, EQ bigint, NETINC double")
    bank = Window.partitionBy("CALLYMD", "CERT").orderBy("version")
    same = F.struct(*FIGURES)
    goes_on = (F.lag("version").over(bank) == F.col("version") - 1) & F.lag(same).over(bank).eqNullSafe(same)
    periods = built.withColumn("new", F.when(goes_on, 0).otherwise(1)).withColumn("period", F.sum("new").over(bank))
    return periods.groupBy("CALLYMD", "CERT", "period").agg(
        F.min("known_from").cast("timestamp_ntz").alias("known_from"),
        F.max_by("known_until", "version").cast("timestamp_ntz").alias("known_until"),
        *[F.first(c).alias(c) for c in FIGURES]).drop("period")


def member_digests(lines: DataFrame, members: DataFrame) -> DataFrame:
    """``(quarter_end, path, digest)``: what a member's lines say, whatever their order.

    The digest has the header, the number of lines and two sums of their hashes; carriage
    returns at the end of a line don't count.
    """
    bare = F.when(ends_with_cr("line"), F.expr("substring(line, 1, octet_length(line) - 1)")).otherwise(F.col("line"))
    total = lambda *seed: F.sum(F.xxhash64("bare", *seed).cast("decimal(38, 0)")).cast("string")
    own = lines.withColumn("bare", bare).groupBy("archive", "member").agg(F.concat_ws(
        ":", F.hex(F.min_by("bare", "line_no")), F.count("*"), total(), total(F.lit(1))).alias("digest"))
    return members.select("quarter_end", "path", "archive", "member").join(own, ["archive", "member"], "left") \
        .select("quarter_end", "path", F.coalesce("digest", F.lit("")).alias("digest"))
