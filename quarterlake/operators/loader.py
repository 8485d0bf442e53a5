"""Load chosen columns straight from the release archives.

A load keeps only the members that hold both keys and at least one requested
column, and keeps a bank only when every such member of its quarter holds it
(inner alignment). A column in several members comes from the first-listed
one. The lines are read once, into a table of the fields wanted. Alignment is a
single ``groupBy`` on the key, which keeps the keys that all members hold,
whatever the number of parts.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quarterlake.operators import release_checks as rc
from quarterlake.functions.text import is_bigint_text, is_decimal_text, name_array
from quarterlake.operators.export import TYPE_GROUPS, WideLayout, expand_values, typed_values
from quarterlake.operators.requests import member_plan
from quarterlake.session import cut_lineage
from quarterlake.sources import release as rel

KEY = ("CALLYMD", "CERT")

def requested_columns(columns) -> list[str]:
    """Upper-cased, de-duplicated request in its own order, keys removed."""
    out: list[str] = []
    for c in columns or []:
        u = str(c).upper()
        if u not in out and u not in KEY:
            out.append(u)
    return out


def members_of(listing: DataFrame, quarters: list[dt.date]) -> DataFrame:
    """The source members of ``quarters`` as a table of literals: a few rows a quarter."""
    members = rel.source_members(rel.archive_manifest(listing)).where(F.col("quarter_end").isin(quarters))
    return listing.sparkSession.createDataFrame(members.collect(), members.schema)


def lines_of(lines: DataFrame, members: DataFrame) -> DataFrame:
    """The lines of some members.

    Their few names are literals of the filter, which Parquet scans use to
    skip the files and row groups of other members.
    """
    names = members.select("archive", "member").collect()
    return lines.where(F.col("member").isin(sorted({r["member"] for r in names}))
                       & F.col("archive").isin(sorted({r["archive"] for r in names})))


def repeated_keys(lines: DataFrame, facts: DataFrame) -> DataFrame:
    """Keys that one member holds more than once."""
    return (rc.lines_per_key(rel.keyed_lines(lines, facts), facts, ["archive", "member", *KEY])
              .where(F.col("n") > 1))


def load_columns(listing: DataFrame, lines: DataFrame, quarters: list[dt.date],
                 columns, refuse_repeated_keys: bool = False) -> DataFrame:
    """Chosen columns of the given quarters, one row per bank per quarter.

    Unknown names are dropped. Raises ``ValueError`` for a request of keys
    only, when a quarter has no member that can take part and, with
    ``refuse_repeated_keys``, when a member taking part holds a key twice.
    Only the members of ``quarters`` are read.
    """
    wanted = requested_columns(columns)
    if not wanted:
        raise ValueError("the request names no column besides the keys")
    members = members_of(listing, quarters)
    lines = lines_of(lines, members)
    facts = rel.settled_facts(lines, members)
    wanted_arr = F.array(*[F.lit(c) for c in wanted])
    used = facts.where(F.array_contains("header", "CERT") & F.array_contains("header", "CALLYMD")
                       & (F.size(F.array_intersect("header", wanted_arr)) > 0))
    found = used.select("quarter_end", F.explode(F.array_intersect("header", wanted_arr)).alias("column")) \
        .distinct().collect()
    present = {r["column"] for r in found}
    lacking = [q for q in quarters if q not in {r["quarter_end"] for r in found}]
    if lacking:
        raise ValueError(f"no usable member for quarter(s) {', '.join(map(str, lacking))}")
    if refuse_repeated_keys and (twice := repeated_keys(lines, used).first()):
        raise ValueError(f"{twice['member']} holds bank {twice['CERT']} more than once")
    return narrow_rows(lines, used, [c for c in wanted if c in present])


def suppliers(facts: DataFrame, columns: list[str]) -> DataFrame:
    """``facts`` with ``n_members``, those of the quarter, and ``takes``: the columns
    (by place in ``columns``) that come from the member, with their field positions.

    A column comes from the first-listed member that has it. One that a quarter lacks
    comes from its first member, at position 0, so that no place is left out.
    """
    has = facts.select("quarter_end", "archive", "member", "member_order",
                       F.posexplode(F.transform(name_array(columns), lambda c: F.coalesce(
                           F.array_position("header", c), F.lit(0)).cast("int"))).alias("place", "field"))
    first = Window.partitionBy("quarter_end", "place").orderBy(F.col("field") == 0, "member_order", "member")
    own = (has.withColumn("n", F.row_number().over(first)).where("n = 1").groupBy("archive", "member")
              .agg(F.collect_list(F.struct("place", "field")).alias("takes")))
    members = facts.groupBy("quarter_end").agg(F.count("*").alias("n_members"))
    none = F.array().cast("array<struct<place:int,field:int>>")
    return cut_lineage(facts.join(own, ["archive", "member"], "left").join(members, "quarter_end")
                            .withColumn("takes", F.coalesce("takes", none)), "suppliers")


def narrow_rows(lines: DataFrame, facts: DataFrame, columns: list[str]) -> DataFrame:
    """The given columns of the banks that every member of their quarter holds.

    The lines are read once, for a table with nothing but the fields wanted. It
    settles the columns' types and is then aligned.
    """
    text = F.transform("takes", lambda t: F.struct(t["place"].alias("place"), F.when(
        t["field"] > 0, F.try_element_at(F.col("fields"), t["field"])).alias("value")))
    narrow = cut_lineage(rel.keyed_lines(lines, suppliers(facts, columns), ("quarter_end", "n_members", "takes"))
                            .select("quarter_end", "n_members", "member", *KEY, text.alias("texts")), "narrow_lines")
    v = F.col("value")
    stats = narrow.select(F.inline("texts")).groupBy("place").agg(
        F.bool_and(F.when(v.isNotNull(), is_bigint_text(v))).alias("_b"),
        F.bool_and(F.when(v.isNotNull(), is_decimal_text(v))).alias("_d"), F.lit(0).alias("n_values"), F.lit(0).alias("n_null"))
    types = {r["column"]: r["type"] for r in rc.column_types(
        stats.withColumn("column", F.get(name_array(columns), F.col("place")))).collect()}
    layout = WideLayout(tuple(columns), tuple(types.get(c, "string") for c in columns))
    held = (narrow.where("CALLYMD is not null and CERT is not null").groupBy("quarter_end", "n_members", *KEY)
                  .agg(F.collect_list(F.struct("member", "texts")).alias("found"))
                  .withColumn("held", F.array_distinct(F.transform("found", lambda line: line["member"])))
                  .where(F.size("held") == F.col("n_members")))
    once = F.transform("held", lambda m: F.get(F.filter("found", lambda line: line["member"] == m), F.lit(0))["texts"])
    placed = held.select(*KEY, F.array_sort(F.flatten(once)).alias("texts"))
    return expand_values(placed.select(*KEY, *[typed_values("texts", layout, t).alias(f"v_{t}") for t in TYPE_GROUPS]),
                         list(KEY), layout)


#: A quarter's banks meet the requests for it in this many parts, by certificate.
BANK_PARTS = 16


def serve_requests(requests: DataFrame, listing: DataFrame, lines: DataFrame) -> DataFrame:
    """Answer every load request at once.

    One row per (request, quarter, bank) present in every member taking part
    in that request's quarter; ``values`` maps each requested column found to
    its text as written. Requests with unreadable labels, keys only or no
    usable member give no rows. Each line is read and shuffled once, with the
    fields that any request wants.

    Every member that has a column takes part when it is asked for, so a bank's
    value of a column is the same for all requests. It is settled once a bank, and
    requests for the same columns of a quarter share their answers until the end.
    """
    facts = rel.source_facts(listing, lines)
    plan = cut_lineage(member_plan(requests, facts).where("used").select(
        "request_id", "quarter_end", "archive", "member", "member_order",
        F.filter("matched", lambda c: ~c.isin(*KEY)).alias("names")), "request_plan")
    columns = plan.select("request_id", "quarter_end", "archive", "member", "member_order", F.explode("names").alias("column"))
    supplied = (columns.groupBy("quarter_end", "column")
                       .agg(F.min(F.struct("member_order", "archive", "member")).alias("from"))
                       .groupBy("from.archive", "from.member").agg(F.collect_list("column").alias("supplied")))
    members = cut_lineage(
        facts.join(plan.select("archive", "member").distinct(), ["archive", "member"])
             .join(supplied, ["archive", "member"], "left")
             .withColumn("supplied", F.coalesce("supplied", F.array().cast("array<string>")))
             .withColumn("fields_of", F.transform("supplied", lambda c: F.array_position("header", c).cast("int"))),
        "request_members")
    asked = cut_lineage(columns.groupBy("request_id", "quarter_end")
                               .agg(F.sort_array(F.collect_set("member_order")).alias("members"),
                                    F.sort_array(F.collect_set("column")).alias("columns"))
                               .groupBy("quarter_end", "members", "columns")
                               .agg(F.collect_list("request_id").alias("requests")), "requests_by_columns")

    values = F.map_from_arrays("supplied", F.transform("fields_of", lambda p: F.try_element_at(F.col("fields"), p)))
    line_of = lambda m: F.get(F.filter("found", lambda line: line["member_order"] == m), F.lit(0))
    banks = (rel.keyed_lines(lines, members, ("quarter_end", "member_order", "supplied", "fields_of"))
                .where(F.col("CALLYMD").isNotNull() & F.col("CERT").isNotNull())
                .groupBy("quarter_end", *KEY)
                .agg(F.collect_list(F.struct("member_order", values.alias("values"))).alias("found"))
                .withColumn("held", F.array_distinct(F.transform("found", lambda line: line["member_order"])))
                .select("quarter_end", *KEY, "held", F.map_from_entries(F.flatten(F.transform(
                    "held", lambda m: F.map_entries(line_of(m)["values"])))).alias("all")))
    complete = (banks.join(asked.select("quarter_end", "members").distinct(), "quarter_end")
                     .where(F.size(F.array_except("members", "held")) == 0)
                     .withColumn("bank_part", F.pmod("CERT", F.lit(BANK_PARTS)).cast("int")))
    parts = F.explode(F.sequence(F.lit(0), F.lit(BANK_PARTS - 1)))
    answers = (complete.join(asked.withColumn("bank_part", parts), ["quarter_end", "members", "bank_part"])
                       .select("requests", "quarter_end", *KEY, F.map_from_arrays(
                           "columns", F.transform("columns", lambda c: F.col("all")[c])).alias("values")))
    return answers.select(F.explode("requests").alias("request_id"), "quarter_end", *KEY, "values")
