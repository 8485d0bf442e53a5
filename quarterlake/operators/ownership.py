"""Top holders and quarter-to-quarter ownership changes.

A bank's rows are paired with its row one calendar quarter later through a
``lead`` over the bank's own history, guarded so that the value is used only
when the next row is exactly the next quarter end. A bank has at most one row
per quarter, so a window partition holds at most a few hundred rows whatever
the panel's size; holders, which can be very large, are never a window key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quarterlake.functions.ids import ID_COLUMNS, top_holder, zero_to_null
from quarterlake.functions.quarters import shift_quarter
from quarterlake.operators.calendar import distinct_quarters, quarter_table

CHANGE_COLUMNS = (
    "CALLYMD", "CERT", "RSSDID", "RSSDHCD", "RSSDHCR", "top_RSSD",
    "RSSDID_next", "RSSDHCD_next", "RSSDHCR_next", "top_RSSD_next",
    "CALLYMD_next", "top_RSSD_next_bankcnt", "exists_next")


def top_holders(panel: DataFrame) -> DataFrame:
    """Distinct bank-quarters with ids cleaned (0 -> null) and ``top_RSSD``.

    Rows are hash-partitioned by bank before repeats are dropped; that one
    exchange serves both the de-duplication and the per-bank windows that
    follow (a bank has at most one row per quarter, so no partition is hot).
    """
    return (panel.select("CALLYMD", "CERT", *ID_COLUMNS).repartition("CERT").distinct()
                 .select("CALLYMD", "CERT",
                         *[zero_to_null(c).alias(c) for c in ID_COLUMNS],
                         top_holder().alias("top_RSSD")))


def with_next_quarter(holders: DataFrame, cols=("top_RSSD",)) -> DataFrame:
    """Add ``CALLYMD_next``, ``has_next`` and ``<col>_next`` from the same bank.

    ``has_next`` is true when the bank reports at the next calendar quarter
    end; the ``_next`` values are null otherwise.
    """
    w = Window.partitionBy("CERT").orderBy("CALLYMD")
    nxt = shift_quarter("CALLYMD", 1)
    has_next = F.coalesce(F.lead("CALLYMD").over(w) == nxt, F.lit(False))
    out = holders.withColumn("CALLYMD_next", nxt).withColumn("has_next", has_next)
    for c in cols:
        out = out.withColumn(f"{c}_next",
                             F.when(F.col("has_next"), F.lead(c).over(w)))
    return out


def holder_bank_counts(holders: DataFrame) -> DataFrame:
    """Banks per (quarter, top holder), holders not null."""
    return (holders.where(F.col("top_RSSD").isNotNull())
                   .groupBy("CALLYMD", "top_RSSD")
                   .agg(F.count("CERT").alias("n_banks")))


def bank_quarter_transitions(panel: DataFrame) -> DataFrame:
    """Every bank-quarter except the latest quarter, paired with the next quarter.

    ``exists_next`` is true when the bank reports next quarter, false when it
    does not but other banks do, and null when nobody reports that quarter.
    ``changed`` marks a different or missing holder on either side.
    """
    return _transitions(panel).select(
        "CALLYMD", "CERT", "top_RSSD", "CALLYMD_next", "top_RSSD_next",
        "exists_next", "changed")


def _transitions(panel: DataFrame, quarters_seen=None) -> DataFrame:
    holders = top_holders(panel)
    qs = sorted(quarters_seen) if quarters_seen is not None else distinct_quarters(panel)
    quarters = quarter_table(panel.sparkSession, qs)
    paired = with_next_quarter(holders, ("RSSDID", "RSSDHCD", "RSSDHCR", "top_RSSD"))
    present = quarters.select(F.col("q").alias("CALLYMD_next"),
                              F.lit(True).alias("next_present"))
    out = (paired.join(present, "CALLYMD_next", "left")
                 .where(F.col("CALLYMD") < F.lit(qs[-1] if qs else None))
                 .withColumn("exists_next",
                             F.when(F.col("has_next"), F.lit(True))
                              .when(F.col("next_present"), F.lit(False)))
                 .withColumn("changed", F.coalesce(
                     F.col("top_RSSD") != F.col("top_RSSD_next"), F.lit(True))))
    return out


def ownership_changes(panel: DataFrame, quarters_seen=None, only=None) -> DataFrame:
    """Banks whose top holder changes by the next quarter, or that stop reporting.

    Rows of the latest quarter are dropped. A missing holder on either side
    counts as a change. ``top_RSSD_next_bankcnt`` is the number of banks under
    the new holder in the next quarter; it comes from a shuffle join against
    per-(quarter, holder) counts, which adaptive execution splits when one
    holder dominates. Ordered by report date and bank.

    ``quarters_seen`` (all report dates of the full panel) and ``only`` (the
    report dates to return) let a caller recompute a few quarters from the
    part of the panel they depend on: those quarters and the next ones.
    """
    trans = _transitions(panel, quarters_seen).where(F.col("changed"))
    if only is not None:
        trans = trans.where(F.col("CALLYMD").isin(list(only)))
    counts = holder_bank_counts(top_holders(panel)).select(
        F.col("CALLYMD").alias("CALLYMD_next"),
        F.col("top_RSSD").alias("top_RSSD_next"),
        F.col("n_banks").alias("top_RSSD_next_bankcnt"))
    out = trans.join(counts, ["CALLYMD_next", "top_RSSD_next"], "left")
    return out.select(*CHANGE_COLUMNS).orderBy("CALLYMD", "CERT")


def acquisitions_by_holder(panel: DataFrame) -> DataFrame:
    """Per next quarter and new top holder, the banks that moved under it.

    A move is a bank reporting next quarter under a non-null holder that
    differs from its current one (or its current one is missing).
    ``holder_bankcnt`` is all banks under that holder in that quarter.
    """
    holders = top_holders(panel)
    paired = with_next_quarter(holders)
    moves = paired.where(
        F.col("has_next") & F.col("top_RSSD_next").isNotNull()
        & F.coalesce(F.col("top_RSSD") != F.col("top_RSSD_next"), F.lit(True)))
    per = (moves.groupBy("CALLYMD_next", "top_RSSD_next")
                .agg(F.count("CERT").alias("n_banks_in")))
    counts = holder_bank_counts(holders).select(
        F.col("CALLYMD").alias("CALLYMD_next"),
        F.col("top_RSSD").alias("top_RSSD_next"),
        F.col("n_banks").alias("holder_bankcnt"))
    return (per.join(counts, ["CALLYMD_next", "top_RSSD_next"], "left")
               .select("CALLYMD_next", "top_RSSD_next", "n_banks_in", "holder_bankcnt"))


def holder_tenure_spans(panel: DataFrame) -> DataFrame:
    """Unbroken runs of consecutive quarters of a bank under one top holder.

    A run ends where the bank's next row is not the next calendar quarter or
    carries a different holder (null equal to null). The run id is a running
    sum over the bank's history; the final grouping keys on (bank, run), which
    the window's partitioning by bank already satisfies, so it adds no shuffle.
    """
    holders = top_holders(panel)
    w = Window.partitionBy("CERT").orderBy("CALLYMD")
    prev_q = F.lag("CALLYMD").over(w)
    prev_top = F.lag("top_RSSD").over(w)
    starts = ~F.coalesce(
        (prev_q == shift_quarter("CALLYMD", -1)) & prev_top.eqNullSafe(F.col("top_RSSD")),
        F.lit(False))
    runs = (holders.withColumn("start", starts.cast("int"))
                   .withColumn("run", F.sum("start").over(
                       w.rowsBetween(Window.unboundedPreceding, Window.currentRow))))
    return (runs.groupBy("CERT", "run")
                .agg(F.min("CALLYMD").alias("first_quarter"),
                     F.max("CALLYMD").alias("last_quarter"),
                     F.first("top_RSSD").alias("top_RSSD"),
                     F.count("*").alias("n_quarters"))
                .select("CERT", "first_quarter", "last_quarter", "top_RSSD", "n_quarters"))
