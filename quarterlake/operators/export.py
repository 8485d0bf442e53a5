"""Assemble checked, wide quarter tables from release members.

How a quarter is assembled:

* every source member of the quarter contributes its data lines, decoded
  with the member's settled encoding and split into fields;
* each non-key column is taken from the first-listed member whose header
  holds it, even where that member's value is null or the bank is missing
  from it ("first column wins");
* parts are aligned on ``(CALLYMD, CERT)`` keeping banks found in any part.

Alignment is one ``groupBy`` on the key over the union of all members'
lines: each line carries only the columns its member wins, so a key's values
come together in one aggregation. That is a single shuffle for any number of
parts and quarters, where chained full outer joins would need one exchange
pair per part. The per-member column positions are computed once from the
headers (metadata bounded by the listing) and stored, so picking a field
costs O(1) per column per line even for tables thousands of columns wide.

Types are inferred once over all the quarters being built, so a column has
one type across them.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quarterlake.functions.quarters import parse_report_date
from quarterlake.functions.text import parse_bigint, parse_double, name_array, quote_name
from quarterlake.operators import release_checks as rc
from quarterlake.session import cut_lineage
from quarterlake.sources import release as rel

KEY = ("CALLYMD", "CERT")

# Column order of the wide table: keys, then columns by the first part that
# carries them in this order, then by position in the earliest quarter.
PART_ORDER = ("stru", "cdi", "fts", "rat")


@dataclass(frozen=True)
class WideLayout:
    """Target columns of a wide quarter table and their Spark types."""

    columns: tuple[str, ...]
    types: tuple[str, ...]

    def schema_ddl(self) -> str:
        return ", ".join(f"`{c}` {t}" for c, t in zip(("CALLYMD", "CERT") + self.columns,
                                                       ("date", "bigint") + self.types))


def plan_layout(facts: DataFrame, lines: DataFrame,
                order_facts: DataFrame | None = None) -> WideLayout:
    """Target columns (ordered) and one inferred type per column.

    Columns are those of ``facts``, typed from their values; their order comes
    from ``order_facts`` (default ``facts``), so that runs building different
    quarters of one release lay columns out the same way. Collects one row
    per distinct column name: metadata whose size is the width of the table,
    not its length.
    """
    present = (facts.select(F.explode("header").alias("column")).distinct())
    cat = ((order_facts if order_facts is not None else facts).select("quarter_end", "part", F.posexplode("header").alias("pos", "column"))
                .where(F.col("column").isNotNull() & ~F.col("column").isin(*KEY)))
    rank = F.coalesce(F.array_position(F.array(*[F.lit(p) for p in PART_ORDER]),
                                       F.col("part")), F.lit(len(PART_ORDER) + 1))
    cat = cat.withColumn("rank", rank)
    order = (cat.groupBy("column")
                .agg(F.min(F.struct("rank", "quarter_end", "pos")).alias("o")))
    types = rc.column_types(rc.value_stats(facts, lines).where(~F.col("column").isin(*KEY)))
    rows = (order.join(present, "column", "inner")
                 .join(types.select("column", "type"), "column", "left")
                 .select("column", "type", "o.rank", "o.quarter_end", "o.pos")
                 .collect())
    rows = sorted(rows, key=lambda r: (r["rank"], r["quarter_end"], r["pos"], r["column"]))
    return WideLayout(tuple(r["column"] for r in rows),
                      tuple(r["type"] or "string" for r in rows))


def column_places(facts: DataFrame, layout: WideLayout) -> tuple[DataFrame, DataFrame]:
    """``(members, places)``: who supplies each column, and where it is found.

    ``members`` adds to ``facts`` the member's ``slot`` among those of its
    quarter and, per column type, the field positions of the columns it
    supplies (``idx_<type>``). ``places`` has one row per quarter: its number
    of members (``n_slots``) and, for every layout column of a type, the slot
    that supplies it and the place in that slot's values (``at_<type>``).
    """
    by_order = Window.partitionBy("quarter_end").orderBy("member_order", "member")
    facts = cut_lineage(facts.withColumn("slot", F.row_number().over(by_order) - 1), "slots")
    supplied = (facts.select("quarter_end", "slot", F.posexplode("header").alias("pos", "column"))
                     .groupBy("quarter_end", "column")
                     .agg(F.min(F.struct("slot", "pos")).alias("from")))
    groups = F.split(F.lit(",".join(map(_group, layout.types))), ",")
    wanted = (facts.groupBy("quarter_end").agg(F.count("*").cast("int").alias("n_slots"))
                   .select("quarter_end", "n_slots",
                           F.posexplode(name_array(layout.columns)).alias("ord", "column"))
                   .withColumn("type", F.get(groups, F.col("ord"))))
    in_slot = Window.partitionBy("quarter_end", "type", "from.slot").orderBy("ord")
    placed = cut_lineage(wanted.join(supplied, ["quarter_end", "column"], "left").select(
        "quarter_end", "n_slots", "type", "ord", "from.slot", (F.col("from.pos") + 1).alias("field"),
        (F.row_number().over(in_slot) - 1).alias("place")), "column_places")

    def listed(t, *values):
        rows = F.sort_array(F.collect_list(F.when(F.col("type") == t, F.struct("ord", *values))))
        return F.transform(rows, lambda r: r[values[0]] if len(values) == 1
                           else F.struct(*[r[v].alias(v) for v in values]))

    own = (placed.where("slot is not null").groupBy("quarter_end", "slot")
                 .agg(*[listed(t, "field").alias(f"idx_{t}") for t in TYPE_GROUPS]))
    none = F.array().cast("array<int>")
    members = facts.join(own, ["quarter_end", "slot"], "left").withColumns(
        {f"idx_{t}": F.coalesce(f"idx_{t}", none) for t in TYPE_GROUPS})
    places = placed.groupBy("quarter_end").agg(
        F.max("n_slots").alias("n_slots"),
        *[listed(t, "slot", "place").alias(f"at_{t}") for t in TYPE_GROUPS])
    return cut_lineage(members, "field_positions"), cut_lineage(places, "column_places")


def positions_by_type(members: DataFrame, layout: WideLayout, position) -> DataFrame:
    """Add ``idx_<type>`` to a per-member table: ``position`` of each layout
    column of that type. Computed once and stored."""
    def of_type(t):
        names = [c for c, tt in zip(layout.columns, layout.types) if _group(tt) == t]
        return F.transform(name_array(names), position).alias(f"idx_{t}")
    return cut_lineage(members.select("*", *[of_type(t) for t in TYPE_GROUPS]),
                       "field_positions")


# Column types are handled in three groups, each carried as one array.
TYPE_GROUPS = ("bigint", "double", "string")


def _group(type_name: str) -> str:
    return type_name if type_name in ("bigint", "double") else "string"


def _typed(raw: F.Column, t: str) -> F.Column:
    if t == "bigint":
        return parse_bigint(raw)
    if t == "double":
        return parse_double(raw)
    if t == "date":
        return parse_report_date(raw)
    return raw


def typed_values(texts: str, layout: WideLayout, group: str) -> F.Column:
    """Values of the layout's columns of one type group, from an array with a struct
    (place, value) for every column of the layout."""
    places = F.expr("array(" + ",".join(str(i) for i, t in enumerate(layout.types) if _group(t) == group) + ")")
    return F.transform(places.cast("array<int>"), lambda i: _typed(F.get(F.col(texts), i)["value"], group))


def member_rows(lines: DataFrame, members: DataFrame, extra=()) -> DataFrame:
    """Each data line with its key and its member's values, typed.

    Values travel as three arrays (``v_bigint``, ``v_double``, ``v_string``)
    in the order of the member's ``idx_<type>``; position 0 gives null. Each
    array is one ``transform`` over these positions, so the generated code
    does not grow with the width of the table (thousands of columns compile
    as fast as ten). ``extra`` columns of ``members`` are added.
    """
    dl = rel.data_lines(lines, members,
                        extra=("quarter_end", *extra) + tuple(f"idx_{t}" for t in TYPE_GROUPS))

    def values(t):
        return F.transform(f"idx_{t}", lambda p: F.when(
            p > 0, _typed(F.try_element_at(F.col("fields"), p), t)))
    return dl.select("quarter_end", "archive", "member", *extra,
                     parse_report_date(rel.field("CALLYMD")).alias("CALLYMD"),
                     parse_bigint(rel.field("CERT")).alias("CERT"),
                     *[values(t).alias(f"v_{t}") for t in TYPE_GROUPS])


def align(lines: DataFrame, facts: DataFrame, layout: WideLayout) -> DataFrame:
    """One row per quarter and key: ``quarter_end``, the key and the layout's columns.

    Banks found in any member are kept. A line is shuffled with the values its member supplies and no
    others; they are put in their places afterwards. Lines without a readable
    key belong to no bank and are left out, so a group has at most one line
    per member, or a few where a member repeats a key (its first one counts).
    """
    members, places = column_places(facts, layout)
    values = [f"v_{t}" for t in TYPE_GROUPS]
    grouped = (member_rows(lines, members, extra=("slot",))
               .where(F.col("CALLYMD").isNotNull() & F.col("CERT").isNotNull())
               .groupBy("quarter_end", *KEY)
               .agg(F.collect_list(F.struct("slot", *values)).alias("found"))
               .join(places, "quarter_end"))
    by_slot = F.transform(F.sequence(F.lit(0), F.col("n_slots") - 1), lambda i: F.get(
        F.filter("found", lambda line: line["slot"] == i), F.lit(0)))
    rows = grouped.withColumn("by_slot", by_slot)
    placed = rows.select("quarter_end", *KEY, *[
        F.transform(f"at_{t}", lambda at: F.get(F.get(F.col("by_slot"), at["slot"])[f"v_{t}"], at["place"]))
        .alias(f"v_{t}") for t in TYPE_GROUPS])
    return expand_values(placed, ["quarter_end", *KEY], layout)


def expand_values(df: DataFrame, keys: list, layout: WideLayout) -> DataFrame:
    """Named, typed columns from the merged value arrays, in layout order."""
    pos = {t: 0 for t in TYPE_GROUPS}
    exprs = []
    for c, tt in zip(layout.columns, layout.types):
        g = _group(tt)
        exprs.append(f"v_{g}[{pos[g]}] AS {quote_name(c)}")
        pos[g] += 1
    return df.selectExpr(*[quote_name(k) for k in keys], *exprs)


def quarter_checks(keyed: DataFrame, facts: DataFrame) -> DataFrame:
    """Per quarter: member count, banks, and the three export checks.

    ``single_date``: one distinct report date (null counted);
    ``date_matches``: none null or unlike the quarter end;
    ``keys_ok``: no member holds a key twice or with a null part.
    """
    per_key = rc.lines_per_key(keyed, facts, ["quarter_end", "member", *KEY])
    per_q = (per_key.groupBy("quarter_end")
                    .agg(F.count_distinct(F.struct("CALLYMD")).alias("n_dates"),
                         F.bool_and(F.coalesce(F.col("CALLYMD") == F.col("quarter_end"),
                                               F.lit(False))).alias("date_matches"),
                         F.bool_and((F.col("n") == 1) & F.col("CALLYMD").isNotNull()
                                    & F.col("CERT").isNotNull()).alias("keys_ok"),
                         F.count_distinct("CERT").alias("n_banks")))
    members = (facts.groupBy("quarter_end")
                    .agg(F.count("*").alias("n_members"),
                         F.min("archive").alias("source_archive")))
    out = members.join(per_q, "quarter_end", "left")
    return out.select(
        "quarter_end", "source_archive", F.col("n_members").cast("bigint").alias("n_members"),
        F.coalesce("n_banks", F.lit(0)).cast("bigint").alias("n_banks"),
        (F.coalesce("n_dates", F.lit(0)) == 1).alias("single_date"),
        F.coalesce("date_matches", F.lit(True)).alias("date_matches"),
        F.coalesce("keys_ok", F.lit(True)).alias("keys_ok"))


def keyed_rows(lines: DataFrame, facts: DataFrame) -> DataFrame:
    return rel.keyed_lines(lines, facts, extra=("quarter_end",)).select(
        "quarter_end", "member", *KEY)


@dataclass
class QuarterBuild:
    """Result of assembling quarters: wide rows, per-quarter checks, layout."""

    rows: DataFrame
    checks: DataFrame
    layout: WideLayout


def build_quarters(lines: DataFrame, facts: DataFrame, order_facts: DataFrame | None = None,
                   layout_facts: DataFrame | None = None) -> QuarterBuild:
    """Assemble every quarter of ``facts`` (source member facts), with the
    columns and types of ``layout_facts`` (default ``facts``)."""
    layout = plan_layout(layout_facts if layout_facts is not None else facts, lines, order_facts)
    rows = align(lines, facts, layout)
    checks = quarter_checks(keyed_rows(lines, facts), facts)
    wide = rows.select(*KEY, *layout.columns, "quarter_end")
    return QuarterBuild(wide, checks, layout)
