"""Load every release member into one growing table per part.

Members are taken in order of archive name, directory and position in the
archive; every archive counts. Each member is a batch for its part's table,
which has the rows of earlier runs: a member whose keys are all stored already is skipped
(a replay, such as a second copy of a quarter), one with no stored key has
its distinct rows appended, and one with some stored keys is refused. Parts
outside the allowed list are rejected. The order-dependent outcome uses the
same round-based resolution as the guarded append, keyed by
``(part, CALLYMD, CERT)``, so parts never interfere with one another.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarterlake.operators import release_checks as rc
from quarterlake.operators.append import ALLOWED_PARTS, first_live_rounds
from quarterlake.operators.export import (WideLayout, expand_values, member_rows,
                                          positions_by_type)
from quarterlake.session import cut_lineage
from quarterlake.sources import release as rel

PART_KEY = ("part", "CALLYMD", "CERT")


def member_outcomes(listing: DataFrame, lines: DataFrame,
                    stored_keys: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """``(outcomes, facts)``: one outcome per release CSV member and the
    members' facts. Outcomes: rejected, skipped, appended or refused.

    ``stored_keys`` (part, CALLYMD, CERT) are those that the part tables hold
    already; without them the tables are empty."""
    facts = rel.csv_facts(listing, lines)
    facts = facts.withColumn("ord", F.struct("archive", "dir", "member_order"))
    keyed = rel.keyed_lines(lines, facts, extra=("part", "ord"))
    keys = (keyed.where(F.col("CERT").isNotNull())
                 .select("archive", "member", "part", "ord", "CALLYMD", "CERT").distinct()
                 .withColumn("batch_id", F.struct("archive", "member")))
    allowed = F.coalesce(F.col("part").isin(*ALLOWED_PARTS), F.lit(False))
    if stored_keys is None:
        keys = keys.withColumn("in_store", F.lit(False))
    else:
        held = stored_keys.select(*PART_KEY).distinct().withColumn("in_store", F.lit(True))
        keys = keys.join(held, list(PART_KEY), "left").fillna(False, ["in_store"])
    keys = cut_lineage(keys, "member_keys")  # every round reads them
    touching = keys.where("in_store").select("batch_id").distinct()
    pairs = keys.where(allowed).join(touching, "batch_id", "left_anti").select("batch_id", "ord", *PART_KEY)
    status = first_live_rounds(pairs, PART_KEY)
    n_keys = keys.groupBy("archive", "member").agg(F.count("*").alias("n_keys"))
    won = (status.where(F.col("st") == "A")
                 .select(F.col("batch_id.archive").alias("archive"),
                         F.col("batch_id.member").alias("member"),
                         F.lit(True).alias("won")))
    first_write = (pairs.join(status.where(F.col("st") == "A").select("batch_id"), "batch_id")
                        .groupBy(*PART_KEY).agg(F.min("ord").alias("first_ord")))
    judged = (keys.join(first_write, list(PART_KEY), "left")
                  .withColumn("stored", F.col("in_store") | F.coalesce(
                      F.col("first_ord") < F.col("ord"), F.lit(False))))
    n_stored = judged.groupBy("archive", "member").agg(F.count_if("stored").alias("n_stored"))
    out = (facts.select("archive", "member", "member_order", "part", "quarter_end")
                .join(n_keys, ["archive", "member"], "left")
                .join(n_stored, ["archive", "member"], "left")
                .join(won, ["archive", "member"], "left")
                .fillna(0, ["n_keys", "n_stored"]).fillna(False, ["won"]))
    outcome = (F.when(~F.coalesce(F.col("part").isin(*ALLOWED_PARTS), F.lit(False)),
                      F.lit("rejected"))
                .when(F.col("n_stored") == F.col("n_keys"), F.lit("skipped"))
                .when(F.col("won"), F.lit("appended"))
                .otherwise(F.lit("refused")))
    return out.withColumn("outcome", outcome), facts


def part_rows(lines: DataFrame, facts: DataFrame, part: str) -> DataFrame:
    """Typed distinct rows (non-null bank) of the given members of one part,
    each member supplying all its own columns."""
    pf = facts.where(F.col("part") == part)
    cols_meta = (pf.select(F.posexplode("header").alias("pos", "column"))
                   .where(F.col("column").isNotNull() & ~F.col("column").isin("CALLYMD", "CERT"))
                   .groupBy("column").agg(F.min("pos").alias("pos")).collect())
    cols = [r["column"] for r in sorted(cols_meta, key=lambda r: (r["pos"], r["column"]))]
    types = dict((r["column"], r["type"]) for r in rc.column_types(
        rc.value_stats(pf, lines).where(F.col("column").isin(cols))).collect())
    layout = WideLayout(tuple(cols), tuple(types.get(c, "string") for c in cols))
    own = positions_by_type(pf, layout, lambda c: F.array_position("header", c).cast("int"))
    rows = member_rows(lines, own).where(F.col("CERT").isNotNull())
    return expand_values(rows, ["archive", "member", "CALLYMD", "CERT"], layout).distinct()
