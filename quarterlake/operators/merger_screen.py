"""Mergers of two owners that would concentrate a market's deposits most."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quarterlake.functions.ids import top_holder

MARKET = ("CALLYMD", "STALP")


def merger_screen(panel: DataFrame, pairs: int = 10) -> DataFrame:
    """The pairs of owners in each quarter and state with the largest rise of the HHI.

    A pair with an owner outside the ``pairs + 1`` largest is beaten by all pairs
    that put one of these in the owner's place, so the others are never paired.
    Products of deposits are compared exactly; equal ones go by the owners' ids.
    """
    rows = panel.select(*MARKET, "CERT", "DEPDOM", top_holder().alias("owner")).distinct()
    owners = (rows.where("STALP is not null and DEPDOM > 0 and owner is not null")
                  .groupBy(*MARKET, "owner").agg(F.sum("DEPDOM").alias("deposits")))
    square = F.pow(F.col("deposits").cast("double"), F.lit(2.0))
    totals = owners.groupBy(*MARKET).agg(F.sum("deposits").alias("total"), F.sum(square).alias("squares"))
    size = Window.partitionBy(*MARKET).orderBy(F.desc("deposits"), "owner")
    top = (owners.withColumn("place", F.row_number().over(size)).where(F.col("place") <= pairs + 1)
                 .groupBy(*MARKET).agg(F.array_sort(F.collect_list(F.struct("owner", "deposits"))).alias("top")))
    both = F.expr("""flatten(transform(top, (a, i) -> transform(slice(top, i + 2, size(top)), b -> named_struct(
        'OWNER_A', a.owner, 'OWNER_B', b.owner, 'a', a.deposits, 'b', b.deposits,
        'less', -cast(a.deposits as decimal(19, 0)) * cast(b.deposits as decimal(19, 0))))))""")
    best = F.slice(F.array_sort(F.transform(both, lambda p: F.struct(
        p["less"].alias("less"), p["OWNER_A"].alias("OWNER_A"), p["OWNER_B"].alias("OWNER_B"),
        p["a"].alias("a"), p["b"].alias("b")))), 1, pairs)
    share = lambda deposits: 100.0 * F.col(deposits) / F.col("total")
    return (top.select(*MARKET, F.posexplode(best).alias("pos", "pair")).join(totals, list(MARKET))
               .select(*MARKET, (F.col("pos") + 1).cast("bigint").alias("PAIR_RANK"), "pair.OWNER_A", "pair.OWNER_B",
                       (1e4 * F.col("squares") / F.col("total") / F.col("total")).alias("HHI"),
                       (2 * share("pair.a") * share("pair.b")).alias("RISE")))
