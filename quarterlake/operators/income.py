"""Income of single quarters from year-to-date reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quarterlake.functions.quarters import shift_quarter

INCOME_COLUMNS = ("NETINC", "INTINC")


def quarterly_income(panel: DataFrame) -> DataFrame:
    """Single-quarter (``_Q``) and trailing four-quarter (``_4Q``) income per bank.

    Banks report income since the start of the year. A quarter's own amount is
    the reported one less that of the quarter before, except in a year's first
    quarter; it is null when the bank did not report the quarter before. The
    trailing sum needs all four quarters. Windows run over one bank's history,
    which has one row per quarter.
    """
    rows = panel.select("CALLYMD", "CERT", *INCOME_COLUMNS).distinct()
    number = F.year("CALLYMD") * 4 + F.quarter("CALLYMD")
    history = Window.partitionBy("CERT").orderBy("_quarter")
    before = F.lag("CALLYMD").over(history) == shift_quarter("CALLYMD", -1)
    out = rows.withColumn("_quarter", number)
    for c in INCOME_COLUMNS:
        out = out.withColumn(f"{c}_Q", F.when(F.quarter("CALLYMD") == 1, F.col(c))
                             .when(before, F.col(c) - F.lag(c).over(history)))
    year = history.rangeBetween(-3, 0)
    return out.select("CALLYMD", "CERT", *[f"{c}_Q" for c in INCOME_COLUMNS], *[
        F.when(F.count(f"{c}_Q").over(year) == 4, F.sum(f"{c}_Q").over(year)).alias(f"{c}_4Q")
        for c in INCOME_COLUMNS])
