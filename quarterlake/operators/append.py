"""Guarded appends of submitted batches to a part table.

A batch is all submitted rows sharing a ``batch_id``; batches are judged in
order of ``(submitted_at, batch_id)``, each against the keys the table holds
after the earlier ones:

* a part outside ``ALLOWED_PARTS`` (lower-cased, not trimmed) is rejected;
* a batch with two different rows for one key is a conflict;
* over its distinct non-null keys: all stored (or none at all) is a replay;
  none stored appends its distinct rows; some stored is a conflict, or, with
  mitigation, appends only the rows whose key is new ("mitigated").

Rows with a null ``CERT`` are never stored.

The order dependence is resolved without a loop over batches. With
mitigation every eligible batch stores all its keys, so a key is stored
before a batch exactly when an earlier eligible batch holds it: one
aggregation per key. Without mitigation a batch appends only if no earlier
*appended* batch shares a key, which is the lexicographically first maximal
independent set of the batch/key conflict graph. It is computed by rounds:
a batch is decided "appended" once every earlier batch sharing a key is
decided "not appended", and "not appended" as soon as an earlier appended
batch shares a key. Each round is two grouped aggregations over the
(batch, key) pairs, materialised in the checkpoint folder; the earliest
undecided batch always settles, and in practice a handful of rounds settle
all of them, since chains of batches sharing keys are short.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarterlake.session import cut_lineage

ALLOWED_PARTS = ("cdi", "stru", "fts", "rat")
KEY = ("CALLYMD", "CERT")
BATCH_META = ("batch_id", "part", "submitted_at")


def data_columns(batches: DataFrame) -> list[str]:
    return [c for c in batches.columns if c not in BATCH_META]


def part_allowed(part) -> F.Column:
    p = F.col(part) if isinstance(part, str) else part
    return F.coalesce(F.lower(p).isin(*ALLOWED_PARTS), F.lit(False))


def batch_summary(batches: DataFrame) -> DataFrame:
    """One row per batch: its part, submission time, row count and order."""
    return (batches.groupBy("batch_id")
                   .agg(F.first("part").alias("part"),
                        F.first("submitted_at").alias("submitted_at"),
                        F.count("*").alias("n_rows"))
                   .withColumn("allowed", part_allowed("part"))
                   .withColumn("ord", F.struct("submitted_at", "batch_id")))


def check_part_allowed(batches: DataFrame) -> DataFrame:
    """Batches naming a part outside the allowed list."""
    return (batch_summary(batches).where(~F.col("allowed"))
                                  .select("batch_id", "part", "n_rows"))


def batch_rows(batches: DataFrame) -> DataFrame:
    """Distinct submitted rows of each batch with a non-null bank."""
    return (batches.where(F.col("CERT").isNotNull())
                   .select("batch_id", *data_columns(batches)).distinct())


def batch_keys(batches: DataFrame) -> DataFrame:
    """Distinct non-null keys of each batch with the number of different rows."""
    return (batch_rows(batches).groupBy("batch_id", *KEY)
                               .agg(F.count("*").alias("n_variants")))


def _flag_stored(keys: DataFrame, stored_keys: DataFrame) -> DataFrame:
    stored = stored_keys.select(*KEY).distinct().withColumn("in_store", F.lit(True))
    return (keys.join(stored, list(KEY), "left")
                .withColumn("in_store", F.coalesce("in_store", F.lit(False))))


def overlapping_keys(batches: DataFrame, stored_keys: DataFrame) -> DataFrame:
    """Keys of each batch that the store already holds (batches judged alone)."""
    return (batch_keys(batches).select("batch_id", *KEY)
            .join(stored_keys.select(*KEY), list(KEY), "left_semi")
            .select("batch_id", *KEY))


def new_rows_only(batches: DataFrame, stored_keys: DataFrame) -> DataFrame:
    """Distinct rows of each batch whose key the store does not hold yet."""
    rows = batch_rows(batches)
    return rows.join(stored_keys.select(*KEY), list(KEY), "left_anti").select(*rows.columns)


def check_key_overlap(batches: DataFrame, stored_keys: DataFrame) -> DataFrame:
    """Each batch judged alone against the store: new, replay or conflict."""
    flagged = _flag_stored(batch_keys(batches), stored_keys)
    per = (flagged.groupBy("batch_id")
                  .agg(F.count("*").alias("n_keys"),
                       F.count_if("in_store").alias("n_stored")))
    out = (batch_summary(batches).select("batch_id", "n_rows")
           .join(per, "batch_id", "left")
           .fillna(0, ["n_keys", "n_stored"]))
    cls = (F.when(F.col("n_stored") == F.col("n_keys"), F.lit("replay"))
            .when(F.col("n_stored") == 0, F.lit("new"))
            .otherwise(F.lit("conflict")))
    return out.select("batch_id", "n_rows", F.col("n_keys").cast("bigint").alias("n_keys"),
                      F.col("n_stored").cast("bigint").alias("n_stored"), cls.alias("class"))


def first_live_rounds(pairs: DataFrame, key=KEY) -> DataFrame:
    """Decide which candidate batches append (see the module docstring).

    ``pairs``: ``(batch_id, ord, *key)`` of candidate batches, whose keys are
    not stored yet. Returns ``(batch_id, ord, st)`` with ``st`` 'A' (the
    batch appends) or 'N' (an earlier appending batch shares a key).
    """
    key = list(key)
    status = pairs.select("batch_id", "ord").distinct().withColumn("st", F.lit("U"))
    status = cut_lineage(status, "append_rounds")
    while True:  # the first undecided batch is decided in every round
        p = pairs.join(status.select("batch_id", "st"), "batch_id")
        per_key = (p.groupBy(*key)
                    .agg(F.min(F.when(F.col("st") != "N", F.col("ord"))).alias("min_live"),
                         F.min(F.when(F.col("st") == "A", F.col("ord"))).alias("min_a")))
        per_batch = (p.join(per_key, key)
                      .groupBy("batch_id", "ord", "st")
                      .agg(F.bool_or(F.coalesce(F.col("min_a") < F.col("ord"), F.lit(False)))
                           .alias("hit"),
                           F.bool_and(F.col("min_live") == F.col("ord")).alias("first")))
        new_st = (F.when(F.col("st") != "U", F.col("st"))
                   .when(F.col("hit"), F.lit("N"))
                   .when(F.col("first"), F.lit("A"))
                   .otherwise(F.lit("U")))
        status = cut_lineage(per_batch.select("batch_id", "ord", new_st.alias("st")),
                             "append_rounds")
        if status.where(F.col("st") == "U").limit(1).count() == 0:
            return status


def guarded_append(batches: DataFrame, stored_keys: DataFrame,
                   mitigate: bool = False) -> tuple[DataFrame, DataFrame]:
    """Outcomes of all batches in order and the rows they append.

    Returns ``(outcomes, appended_rows)``. ``outcomes`` has one row per batch:
    ``batch_id, part, submitted_at, outcome, n_keys, n_stored, n_appended``,
    where ``n_stored`` counts keys stored before the batch. ``appended_rows``
    holds ``batch_id`` and the data columns of the rows to append.
    """
    summary = cut_lineage(batch_summary(batches), "append_batches")
    keys = cut_lineage(
        _flag_stored(batch_keys(batches), stored_keys)
        .join(summary.select("batch_id", "ord", "allowed"), "batch_id"),
        "append_keys")
    conflicted = (keys.groupBy("batch_id")
                      .agg(F.bool_or(F.col("n_variants") > 1).alias("dup"),
                           F.bool_or("in_store").alias("touches_store")))
    info = (summary.join(conflicted, "batch_id", "left")
                   .fillna(False, ["dup", "touches_store"])
                   .withColumn("eligible", F.col("allowed") & ~F.col("dup")))
    elig = info.where("eligible").select("batch_id")
    if mitigate:
        writers = keys.join(elig, "batch_id", "left_semi")
    else:
        cands = info.where(F.col("eligible") & ~F.col("touches_store")).select("batch_id")
        pairs = keys.join(cands, "batch_id", "left_semi").select("batch_id", "ord", *KEY)
        status = first_live_rounds(pairs)
        winners = status.where(F.col("st") == "A").select("batch_id")
        writers = keys.join(winners, "batch_id", "left_semi")
    first_write = writers.groupBy(*KEY).agg(F.min("ord").alias("first_ord"))
    judged = (keys.join(first_write, list(KEY), "left")
                  .withColumn("stored_before", F.col("in_store") | F.coalesce(
                      F.col("first_ord") < F.col("ord"), F.lit(False))))
    per = (judged.groupBy("batch_id")
                 .agg(F.count("*").alias("n_keys"),
                      F.count_if("stored_before").alias("n_stored")))
    info = (info.join(per, "batch_id", "left").fillna(0, ["n_keys", "n_stored"]))
    if mitigate:
        accepted = (F.col("n_stored") == 0)
    else:
        info = info.join(winners.withColumn("won", F.lit(True)), "batch_id", "left") \
                   .fillna(False, ["won"])
        accepted = F.col("won")
    outcome = (F.when(~F.col("allowed"), F.lit("rejected"))
                .when(F.col("dup"), F.lit("conflict"))
                .when(F.col("n_stored") == F.col("n_keys"), F.lit("replay"))
                .when(accepted, F.lit("appended"))
                .otherwise(F.lit("mitigated" if mitigate else "conflict")))
    info = info.withColumn("outcome", outcome)
    taking = info.where(F.col("outcome").isin("appended", "mitigated")).select("batch_id")
    new_keys = judged.where(~F.col("stored_before")).select("batch_id", *KEY)
    rows = (batch_rows(batches).join(taking, "batch_id", "left_semi")
                               .join(new_keys, ["batch_id", *KEY], "left_semi"))
    rows = cut_lineage(rows, "append_rows")
    n_app = rows.groupBy("batch_id").agg(F.count("*").alias("n_appended"))
    outcomes = (info.join(n_app, "batch_id", "left").fillna(0, ["n_appended"])
                    .select("batch_id", "part", "submitted_at", "outcome",
                            F.col("n_keys").cast("bigint").alias("n_keys"),
                            F.col("n_stored").cast("bigint").alias("n_stored"),
                            F.col("n_appended").cast("bigint").alias("n_appended")))
    return outcomes, rows
