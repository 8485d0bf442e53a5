"""Find which old column each new one continues when a release renames columns."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

KEY = ("CALLYMD", "CERT")


def _values(rows: DataFrame, newest: bool, side: str) -> DataFrame:
    """Each bank's newest or oldest row of every quarter of the year, a value a row."""
    pick = F.max_by if newest else F.min_by
    columns = [c for c in rows.columns if c not in KEY]
    text = lambda c: F.nullif(F.upper(F.trim(F.regexp_replace(F.col(c).cast("string"), r"\s+", " "))), F.lit(""))
    picked = rows.groupBy("CERT", F.month("CALLYMD").alias("season")).agg(
        pick(F.array(*[text(c) for c in columns]), "CALLYMD").alias("values"))
    return picked.select("CERT", "season", F.posexplode("values").alias("pos", "value")).where("value is not null") \
        .select("CERT", "season", F.array(*map(F.lit, columns))[F.col("pos")].alias(f"{side}_name"),
                F.col("value").alias(side))


def column_likeness(old: DataFrame, new: DataFrame) -> DataFrame:
    """``(old_name, new_name, likeness, n)`` for pairs of columns with values of the same banks.

    A bank's last old row is compared with its first new one of the same quarter of
    the year, since some amounts start anew each January. Texts are alike if equal but for
    case and white space, numbers the more the smaller their ratio; likeness is the
    average. Rows multiply by the columns of the other table, not by its rows.
    """
    both = _values(old, True, "old").join(_values(new, False, "new"), ["CERT", "season"])
    a, b = F.expr("try_cast(old as double)"), F.expr("try_cast(new as double)")
    alike = (F.when(F.col("old") == F.col("new"), 1.0)
              .when((a * b) > 0, F.exp(-8 * F.abs(F.log(a / b))))
              .otherwise(0.0))
    real = ~(F.coalesce(a == 0, F.lit(False)) | F.coalesce(b == 0, F.lit(False)))  # 0 often stands for no value
    return both.where(real).groupBy("old_name", "new_name").agg(F.avg(alike).alias("likeness"), F.count("*").alias("n"))


def match_renamed_columns(old: DataFrame, new: DataFrame) -> DataFrame:
    """``(OLD_NAME, NEW_NAME)``: the most alike columns first, each name used once.

    The driver handles one row for each pair of columns. Columns without values of
    common banks stay unmatched.
    """
    scores = column_likeness(old, new).collect()
    best: dict[str, dict[str, float]] = {}
    for r in scores:
        best.setdefault(r.old_name, {})[r.new_name] = r.likeness * r.n / (r.n + 1)
    pairs, taken = [], set()
    for _, a, b in sorted(((-s, a, b) for a, row in best.items() for b, s in row.items())):
        if a not in {x for x, _ in pairs} and b not in taken:
            pairs.append((a, b))
            taken.add(b)
    return old.sparkSession.createDataFrame(pairs, "OLD_NAME string, NEW_NAME string")
