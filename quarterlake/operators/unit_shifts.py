"""Find amounts that a quarter reports in another unit than the quarter before."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

AMOUNTS = ("ASSET", "DEP", "DEPDOM", "EQ", "NETINC", "LNLSNET", "INTINC")


def unit_shifts(panel: DataFrame, columns=AMOUNTS, unit: float = 1000.0) -> DataFrame:
    """``(CALLYMD, COLUMN_NAME, FACTOR)`` where a column's unit changes.

    The median of a column's positive values is compared with that of the panel's
    previous quarter. FACTOR is the power of ``unit`` nearest to their ratio, and
    listed if it isn't 1. The window below has one row per quarter.
    """
    rows = panel.select("CALLYMD", "CERT", *columns).distinct().where("CALLYMD is not null")
    medians = rows.groupBy("CALLYMD").agg(
        *[F.median(F.when(F.col(c) > 0, F.col(c))).alias(c) for c in columns])
    before = Window.orderBy("CALLYMD")
    ratios = medians.select("CALLYMD", *[(F.col(c) / F.lag(c).over(before)).alias(c) for c in columns])
    steps = F.array(*[F.struct(F.lit(c).alias("COLUMN_NAME"), F.col(c).alias("ratio")) for c in columns])
    power = F.round(F.log("ratio") / F.log(F.lit(unit)))
    return (ratios.select("CALLYMD", F.inline(steps)).where(power != 0)
                  .select("CALLYMD", "COLUMN_NAME", F.pow(F.lit(unit), power).alias("FACTOR")))
