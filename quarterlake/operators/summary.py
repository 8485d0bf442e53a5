"""Quarterly industry totals, counts and ratios."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarterlake.functions.ids import bhc_id


def industry_summary(panel: DataFrame) -> DataFrame:
    """One row per quarter: sums, bank and owner counts, leverage, banks per owner.

    Every row counts, repeated rows included. A sum of only nulls is 0.
    ``COUNT`` counts distinct banks and ``BHC_COUNT`` distinct owners
    (``bhc_id``), where a missing owner counts as one value; wrapping the value
    in a struct makes ``count(DISTINCT)`` count null. Ratios are null instead
    of failing when the denominator is 0.

    Plan: one scan of six columns and one aggregation; the distinct counts are
    expanded and pre-aggregated map-side, so a dominant owner or bank never
    lands whole in one task.
    """
    out = (panel
           .select("CALLYMD", "CERT", "ASSET", "DEPDOM", "EQ",
                   bhc_id().alias("owner"))
           .groupBy("CALLYMD")
           .agg(F.coalesce(F.sum("ASSET"), F.lit(0)).cast("bigint").alias("ASSET_SUM"),
                F.coalesce(F.sum("DEPDOM"), F.lit(0)).cast("bigint").alias("DEPDOM_SUM"),
                F.coalesce(F.sum("EQ"), F.lit(0)).cast("bigint").alias("EQ_SUM"),
                F.count_distinct(F.struct("CERT")).alias("COUNT"),
                F.count_distinct(F.struct("owner")).alias("BHC_COUNT")))
    return add_industry_ratios(out).orderBy("CALLYMD")


def add_industry_ratios(sums: DataFrame) -> DataFrame:
    return (sums
            .withColumn("LEVERAGE", F.try_divide(F.col("ASSET_SUM").cast("double"),
                                                 F.col("EQ_SUM").cast("double")))
            .withColumn("LEVERAGE", F.when(F.col("EQ_SUM") != 0, F.col("LEVERAGE")))
            .withColumn("BK_TO_BHC", F.when(F.col("BHC_COUNT") != 0,
                                            F.col("COUNT") / F.col("BHC_COUNT")))
            .select("CALLYMD", "ASSET_SUM", "DEPDOM_SUM", "EQ_SUM", "COUNT",
                    "BHC_COUNT", "LEVERAGE", "BK_TO_BHC"))
