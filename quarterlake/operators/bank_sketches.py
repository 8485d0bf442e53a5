"""Stored summaries of who reports in a quarter, to compare any two quarters.

A quarter's summary is a theta sketch of its banks: exact up to ``2 ** SIZE``
banks, and of bounded size beyond, where the banks common to two quarters are off by
less than 5 % of those in either (more than six standard errors).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarterlake.operators.calendar import distinct_quarters
from quarterlake.sources.panel_store import read_or_none

SIZE = 14


def add_quarter_sketches(panel: DataFrame, store: str) -> DataFrame:
    """Append the summaries of quarters that ``store`` lacks; return all of them."""
    spark = panel.sparkSession
    stored = read_or_none(spark, store)
    new = panel if stored is None else panel.join(F.broadcast(stored.select("CALLYMD")), "CALLYMD", "left_anti")
    (new.where("CALLYMD is not null and CERT is not null").groupBy("CALLYMD")
        .agg(F.theta_sketch_agg("CERT", SIZE).alias("banks")).write.mode("append").parquet(store))
    return spark.read.parquet(store)


def common_banks(sketches: DataFrame) -> DataFrame:
    """Estimated number of banks that report in both quarters, for every pair."""
    quarters = F.array(*[F.lit(q) for q in distinct_quarters(sketches)]).cast("array<date>")
    later = F.filter(quarters, lambda q: q > F.col("CALLYMD"))
    first = sketches.select(F.col("CALLYMD").alias("QUARTER_A"), F.col("banks").alias("a"),
                            F.explode(later).alias("QUARTER_B"))
    second = sketches.select(F.col("CALLYMD").alias("QUARTER_B"), F.col("banks").alias("b"))
    return first.join(second, "QUARTER_B").select(
        "QUARTER_A", "QUARTER_B",
        F.theta_sketch_estimate(F.theta_intersection("a", "b")).cast("double").alias("COMMON"))
