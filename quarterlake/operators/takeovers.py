"""Follow takeovers to the banks that survive, and restate history as theirs.

``mergers`` has one row per closed bank: ``CERT`` was taken over by ``ACQCERT``,
which can be null or have been taken over itself.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarterlake.session import cut_lineage

SUMMED = ("ASSET", "DEPDOM", "EQ", "NETINC")


def bank_successors(mergers: DataFrame) -> DataFrame:
    """``(CERT, SUCCESSOR, STEPS, ENDLESS)`` for every closed bank.

    Each round every bank jumps to where its present goal has got to, so the
    distance covered doubles and the number of rounds grows with the logarithm
    of the longest chain. While a chain goes on, each round ends some banks' way;
    once none ends, those still moving are on their way round a circle.
    """
    links = mergers.select("CERT", F.col("ACQCERT").alias("to")).where("CERT is not null").distinct()
    ways = links.where("to is not null").withColumn("steps", F.lit(1).cast("bigint"))
    before, moving = None, -1
    while moving and moving != before:
        before = moving
        ahead = ways.select(F.col("CERT").alias("to"), F.col("to").alias("next"), F.col("steps").alias("more"))
        ways = cut_lineage(ways.select("CERT", "to", "steps").join(ahead, "to", "left").select(
            "CERT", F.coalesce("next", "to").alias("to"),
            (F.col("steps") + F.coalesce("more", F.lit(0))).alias("steps"),
            F.col("next").isNotNull().alias("moving")), "takeovers")
        moving = ways.where("moving").count()
    ends = ways.select("CERT", F.when(~F.col("moving"), F.col("to")).alias("SUCCESSOR"),
                       F.when(~F.col("moving"), F.col("steps")).alias("STEPS"), F.col("moving").alias("ENDLESS"))
    return ends.unionByName(links.where("to is null").select(
        "CERT", F.lit(None).cast("bigint").alias("SUCCESSOR"), F.lit(0).cast("bigint").alias("STEPS"),
        F.lit(False).alias("ENDLESS")))


def pro_forma_history(panel: DataFrame, successors: DataFrame) -> DataFrame:
    """Each quarter's banks and amounts under the banks that survived them.

    Banks without a successor, also those whose takeovers never end, stand for
    themselves. Sums skip nulls.
    """
    rows = panel.select("CALLYMD", "CERT", *SUMMED).distinct()
    owner = F.coalesce("SUCCESSOR", "CERT").alias("SUCCESSOR")
    known = successors.where("SUCCESSOR is not null").select("CERT", "SUCCESSOR")
    return (rows.join(known, "CERT", "left").select("CALLYMD", owner, *SUMMED)
                .groupBy("CALLYMD", "SUCCESSOR")
                .agg(F.count("*").alias("N_BANKS"), *[F.sum(c).alias(c) for c in SUMMED]))
