"""Rank each bank's ratios among banks of similar size."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

KEY = ("CALLYMD", "CERT")
RATIOS = ("ROA", "ROE", "NIMY")

#: Banks of a quarter that are compared in one group; larger quarters are cut by size.
GROUP_BANKS = 200_000


def peer_ranks(panel: DataFrame, ratios=RATIOS, group_banks: int = GROUP_BANKS) -> DataFrame:
    """``(CALLYMD, CERT, N_PEERS, <ratio>_RANK...)`` of every bank with a positive ASSET.

    Peers are the other banks of the quarter with at least half and at most twice the
    ASSET. A rank is the percentage of peers with a lower ratio, equal ones counting
    half, among those that report it.

    Banks are never paired with their peers. A quarter is cut by size into groups of
    about ``group_banks``. A bank is counted in its own group and asks each group that
    its peers can lie in; the groups' answers are added up.
    """
    banks = panel.select(*KEY, "ASSET", *[F.col(r).cast("double").alias(r) for r in ratios]).distinct().where("ASSET > 0")
    largest = panel.groupBy("CALLYMD").count().agg(F.max("count")).first()[0] or 0
    n_groups = -(-largest // group_banks)
    asking = (banks.withColumn("low", F.expr("ASSET - ASSET div 2"))
                   .withColumn("high", F.expr("ASSET + least(ASSET, 9223372036854775807 - ASSET)")))
    if n_groups > 1:
        cuts = panel.where("ASSET > 0").groupBy("CALLYMD").agg(
            F.percentile_approx("ASSET", [i / n_groups for i in range(1, n_groups)]).alias("cuts"))
        group = lambda size: F.size(F.filter("cuts", lambda cut: cut < F.col(size)))
        asking = (asking.join(F.broadcast(cuts), "CALLYMD").withColumn("own", group("ASSET"))
                        .withColumn("group", F.explode(F.sequence(group("low"), group("high")))).drop("cuts"))
    else:
        asking = asking.withColumns({"own": F.lit(0), "group": F.lit(0)})
    counts = ["n", *[f"{r}_{c}" for r in ratios for c in ("n", "lower")]]
    found = (asking.groupBy("CALLYMD", "group")
                   .applyInArrow(lambda t: _count_peers(t, ratios),
                                 "CALLYMD date, CERT bigint, " + ", ".join(f"`{c}` bigint" for c in counts))
                   .groupBy(*KEY).agg(*[F.sum(c).alias(c) for c in counts]))
    # A bank is no peer of its own, but was counted once as its own equal.
    rank = lambda r: F.when(F.col(f"{r}_n") > 1, 50.0 * (F.col(f"{r}_lower") - 1) / (F.col(f"{r}_n") - 1))
    return found.select(*KEY, (F.col("n") - 1).alias("N_PEERS"), *[rank(r).alias(f"{r}_RANK") for r in ratios])


def _count_peers(asking: pa.Table, ratios) -> pa.Table:
    """For each row, the group's banks between ``low`` and ``high``: all (``n``) and, for each
    ratio, those that report it and twice those with a lower one plus those with an equal one."""
    size, low, high, own, group = (asking[c].to_numpy() for c in ("ASSET", "low", "high", "own", "group"))
    counted = own == group

    def between(sizes):
        return np.searchsorted(sizes, low, "left"), np.searchsorted(sizes, high, "right")
    start, end = between(np.sort(size[counted]))
    out = {"CALLYMD": asking["CALLYMD"], "CERT": asking["CERT"], "n": end - start}
    for r in ratios:
        known = asking[r].is_valid().to_numpy()
        value = asking[r].fill_null(0.0).to_numpy()
        banks = np.flatnonzero(counted & known)
        banks = banks[np.argsort(size[banks], kind="stable")]
        start, end = between(size[banks])
        ordered = np.sort(value[banks])
        places = np.searchsorted(ordered, value[banks], "left")
        lower = sum(_smaller(places, end, limit) - _smaller(places, start, limit)
                    for limit in (np.searchsorted(ordered, value, side) for side in ("left", "right")))
        out[f"{r}_n"] = pa.array(end - start, mask=~known)
        out[f"{r}_lower"] = pa.array(lower, mask=~known)
    return pa.table(out)


def _smaller(places: np.ndarray, ends: np.ndarray, limits: np.ndarray) -> np.ndarray:
    """How many of the first ``ends[i]`` places are smaller than ``limits[i]``, for each i.

    Places are dealt by one bit after another, the highest first, and keep their order,
    so that what lies before an end stays a prefix of either half.
    """
    found = np.zeros(len(ends), "int64")
    for bit in reversed(range(len(places).bit_length())):
        one = (places >> bit & 1).astype(bool)
        zeros = np.concatenate([[0], np.cumsum(~one)])
        before, up = zeros[ends], (limits >> bit & 1).astype(bool)
        found += np.where(up, before, 0)
        ends = np.where(up, zeros[-1] + ends - before, before)
        places = np.concatenate([places[~one], places[one]])
    return found
