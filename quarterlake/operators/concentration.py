"""National deposit concentration: bank and owner shares, Herfindahl index."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarterlake.functions.ids import bhc_id
from quarterlake.functions.quarters import shift_quarter
from quarterlake.operators.ownership import with_next_quarter

# Default cutoff: concentration is reported for quarters after this date.
DEFAULT_CUTOFF = dt.date(2011, 7, 21)


def _after(panel: DataFrame, cutoff) -> DataFrame:
    return panel.where(F.col("CALLYMD") > F.lit(cutoff).cast("date"))


def owner_deposits(panel: DataFrame) -> DataFrame:
    """Domestic deposits per (quarter, owner); rows without an owner form one group."""
    return (panel.select("CALLYMD", bhc_id().alias("BHC_ID"), "DEPDOM")
                 .groupBy("CALLYMD", "BHC_ID")
                 .agg(F.sum("DEPDOM").cast("double").alias("x")))


def deposit_hhi(panel: DataFrame, cutoff=DEFAULT_CUTOFF) -> DataFrame:
    """Herfindahl-Hirschman index of domestic deposits by owner, per quarter.

    Uses HHI = 10000 * sum(x^2) / (sum x)^2 over owner deposits ``x``, which
    equals the sum of squared percentage shares but needs two grouped
    aggregations and no join back to the rows. The cutoff filter reaches the
    Parquet scan. HHI is null when the quarter's total is 0 or null.
    """
    return _index(owner_deposits(_after(panel, cutoff)), "HHI").orderBy("CALLYMD")


def _index(owners: DataFrame, name: str) -> DataFrame:
    per_q = (owners.groupBy("CALLYMD")
                   .agg(F.sum(F.col("x") * F.col("x")).alias("sx2"), F.sum("x").alias("total")))
    hhi = F.when((F.col("total").isNotNull()) & (F.col("total") != 0),
                 F.lit(10000.0) * F.col("sx2") / (F.col("total") * F.col("total")))
    return per_q.select("CALLYMD", hhi.alias(name))


def hhi_change_sources(panel: DataFrame, cutoff=DEFAULT_CUTOFF) -> DataFrame:
    """Split each quarter's change of the deposit index by its cause.

    ``HHI_MOVED`` keeps the quarter's deposits but puts each bank under its
    owner of the next quarter (banks that stop reporting keep theirs), so
    ``HHI_MOVED - HHI`` is the effect of changed owners alone, and
    ``HHI_NEXT - HHI_MOVED`` that of growth, entry and exit. Quarters without
    a next quarter in the panel are left out.
    """
    banks = (_after(panel, cutoff)
             .select("CALLYMD", "CERT", bhc_id().alias("owner"), "DEPDOM").distinct())
    paired = with_next_quarter(banks, ("owner",))

    def index(owner, name):
        return _index(paired.groupBy("CALLYMD", owner.alias("owner"))
                            .agg(F.sum("DEPDOM").cast("double").alias("x")), name)
    own = index(F.col("owner"), "HHI")
    moved = index(F.when(F.col("has_next"), F.col("owner_next")).otherwise(F.col("owner")),
                  "HHI_MOVED")
    following = own.select(shift_quarter("CALLYMD", -1).alias("CALLYMD"),
                           F.col("HHI").alias("HHI_NEXT"))
    return own.join(moved, "CALLYMD").join(following, "CALLYMD").orderBy("CALLYMD")


def owner_market_share(panel: DataFrame, cutoff=DEFAULT_CUTOFF) -> DataFrame:
    """Each owner's percentage share of the quarter's domestic deposits.

    The squares of these shares sum to ``deposit_hhi``. An owner whose
    deposits are all null has share 0; every share is null when the quarter's
    total is 0 or null. Quarter totals are one row per quarter (calendar
    bounded) and are broadcast back to the owner groups.
    """
    owners = owner_deposits(_after(panel, cutoff))
    totals = owners.groupBy("CALLYMD").agg(F.sum("x").alias("total"))
    share = F.when((F.col("total").isNotNull()) & (F.col("total") != 0),
                   F.lit(100.0) * F.coalesce(F.col("x"), F.lit(0.0)) / F.col("total"))
    return (owners.join(F.broadcast(totals), "CALLYMD", "left")
                  .select("CALLYMD", "BHC_ID", share.alias("MKT_SH")))


def bank_deposit_shares(panel: DataFrame) -> DataFrame:
    """Each bank's percentage share of national domestic deposits in its quarter.

    Repeated rows are taken once. ``DEPDOM_t`` is the quarter total (null when
    every value is null); ``MKT_SH`` is null when the bank's deposits are null
    or the total is 0 or null. The per-quarter totals are joined back as a
    broadcast side: one row per report date, so at most 366 rows per year of
    history whatever the panel's size.
    """
    rows = (panel.select("CALLYMD", "CERT", "DEPDOM", "RSSDHCR", "RSSDID")
                 .distinct())
    totals = (rows.groupBy("CALLYMD")
                  .agg(F.sum("DEPDOM").cast("bigint").alias("DEPDOM_t")))
    totals = F.broadcast(totals)
    share = F.when(F.col("DEPDOM").isNotNull() & F.col("DEPDOM_t").isNotNull()
                   & (F.col("DEPDOM_t") != 0),
                   F.lit(100.0) * F.col("DEPDOM") / F.col("DEPDOM_t"))
    return (rows.join(totals, "CALLYMD", "left")
                .select("CALLYMD", "CERT", "DEPDOM", "DEPDOM_t",
                        share.alias("MKT_SH"), bhc_id().alias("BHC_ID")))


def state_deposit_hhi(panel: DataFrame, cutoff=DEFAULT_CUTOFF) -> DataFrame:
    """Deposit concentration by owner within each state, per quarter.

    The national index treats the country as one deposit market; this is the
    same index per state (``STALP``, rows without a state form one group).
    ``n_banks`` counts distinct banks in the market (a bank has one owner per
    quarter, so the owners' distinct counts add up). Two grouped aggregations,
    keyed by (quarter, state, owner) and then (quarter, state), both combined
    map-side.
    """
    owners = (_after(panel, cutoff)
              .select("CALLYMD", "STALP", "CERT", bhc_id().alias("BHC_ID"), "DEPDOM")
              .groupBy("CALLYMD", "STALP", "BHC_ID")
              .agg(F.sum("DEPDOM").cast("double").alias("x"),
                   F.count_distinct("CERT").alias("_banks")))
    per = (owners.groupBy("CALLYMD", "STALP")
                 .agg(F.sum(F.col("x") * F.col("x")).alias("sx2"), F.sum("x").alias("total"),
                      F.sum("_banks").alias("n_banks")))
    hhi = F.when(F.col("total").isNotNull() & (F.col("total") != 0),
                 F.lit(10000.0) * F.col("sx2") / (F.col("total") * F.col("total")))
    return per.select("CALLYMD", "STALP", F.col("n_banks").cast("bigint").alias("n_banks"),
                      hhi.alias("HHI"))
