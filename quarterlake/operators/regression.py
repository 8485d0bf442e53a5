"""Least squares with an effect for every bank and every quarter."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarterlake.session import cut_lineage

#: A variable counts as undetermined if less than this share of its variation is its own.
OWN_SHARE = 1e-10
SCHEMA = "VARIABLE string, COEFFICIENT double, STD_ERROR double, N_ROWS bigint, N_BANKS bigint"


def _stacked(banks: pd.DataFrame, days: np.ndarray, columns: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Bank and quarter numbers of all rows of a batch, and their values less the bank's mean."""
    size = banks.days.map(len).to_numpy()
    bank = np.repeat(np.arange(len(banks)), size)
    values = np.column_stack([np.concatenate(banks[c].tolist()) for c in columns])
    return bank, np.searchsorted(days, np.concatenate(banks.days.tolist())), _less_means(values, bank, size)


def _less_means(values: np.ndarray, bank: np.ndarray, size: np.ndarray) -> np.ndarray:
    sums = np.column_stack([np.bincount(bank, v, len(size)) for v in values.T])
    return values - (sums / size[:, None])[bank]


def panel_regression(rows: DataFrame, outcome: str, variables: list[str]) -> DataFrame:
    """``(VARIABLE, COEFFICIENT, STD_ERROR, N_ROWS, N_BANKS)`` of the model
    outcome = bank effect + quarter effect + coefficients x variables + error.

    rows: (CALLYMD, CERT, outcome, variables) without nulls. Errors are clustered by
    bank. If the data don't determine all coefficients, all are null.

    A bank's effect is its mean, so it is taken off within the bank. What is left for
    the quarters' effects is a system with one equation a quarter, summed up over the
    banks by Spark and solved exactly: no rounds over the data. A bank's rows (one a
    quarter) fit in a task, and the driver holds one number for each pair of quarters.
    """
    spark, columns = rows.sparkSession, [outcome, *variables]
    m = len(columns)
    banks = cut_lineage(rows.select("CERT", F.unix_date("CALLYMD").alias("days"), *[F.col(c).cast("double") for c in columns])
                        .groupBy("CERT").agg(*[F.collect_list(c).alias(c) for c in ("days", *columns)]), "regression")
    days = np.array(sorted(r[0] for r in banks.select(F.explode("days")).distinct().collect()))
    n = len(days)

    def equations(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros((n, n + m))
        for part in batches:
            bank, quarter, values = _stacked(part, days, columns)
            there = np.bincount(bank * n + quarter, minlength=len(part) * n).reshape(-1, n).astype(float)
            total[:, :n] += np.diag(there.sum(axis=0)) - (there / there.sum(axis=1, keepdims=True)).T @ there
            total[:, n:] += np.column_stack([np.bincount(quarter, v, n) for v in values.T])
        row, column = np.nonzero(total)
        yield pd.DataFrame({"row": row, "column": column, "value": total[row, column]})

    system = np.zeros((n, n + m))
    for r in (banks.mapInPandas(equations, "row int, column int, value double")
                   .groupBy("row", "column").agg(F.sum("value").alias("value")).collect()):
        system[r["row"], r["column"]] = r["value"]
    effects = np.linalg.lstsq(system[:, :n], system[:, n:], rcond=1e-11)[0] if n else np.zeros((0, m))

    def products(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in batches:
            bank, quarter, values = _stacked(part, days, columns)
            size = np.bincount(bank, minlength=len(part))
            rest = _less_means(values - effects[quarter], bank, size)
            both = [np.bincount(bank, rest[:, i] * rest[:, j], len(part)) for i in range(m) for j in range(m)]
            spread = [np.bincount(bank, v * v, len(part)) for v in values.T]
            yield pd.DataFrame({"n": size, "sums": np.column_stack(both + spread).tolist()})

    sums = cut_lineage(banks.mapInPandas(products, "n long, sums array<double>"), "regression")
    total = sums.agg(F.count("*"), F.coalesce(F.sum("n"), F.lit(0)),
                     *[F.coalesce(F.sum(F.col("sums")[k]), F.lit(0.0)) for k in range(m * m + m)]).first()
    both, spread = np.array(total[2:2 + m * m]).reshape(m, m), np.array(total[2 + m * m:])
    own, scale = both[1:, 1:], np.sqrt(spread[1:])
    found = [(None, None)] * len(variables)
    if (scale > 0).all() and np.linalg.eigvalsh(own / np.outer(scale, scale))[0] > OWN_SHARE:
        inverse = np.linalg.inv(own)
        slopes = inverse @ both[1:, 0]
        # Sum over a bank's rows of variable times error, for each variable.
        score = [F.col("sums")[i * m] - sum(F.col("sums")[i * m + j] * float(slopes[j - 1]) for j in range(1, m))
                 for i in range(1, m)]
        spread_of = sums.agg(*[F.sum(a * b) for a in score for b in score]).first()
        errors = inverse @ np.array(spread_of).reshape(m - 1, m - 1) @ inverse
        found = list(zip(slopes.tolist(), np.sqrt(np.diag(errors)).tolist()))
    return spark.createDataFrame([(v, *f, total[1], total[0]) for v, f in zip(variables, found)], SCHEMA)


def profitability_regression(panel: DataFrame) -> DataFrame:
    """How the return on assets goes with a bank's size (log of ASSET) and capital (EQ in
    percent of ASSET), net of lasting differences between banks and between quarters."""
    rows = (panel.select("CALLYMD", "CERT", "ASSET", "EQ", "ROA").distinct()
                 .where("ASSET > 0 and EQ is not null and ROA is not null and not isnan(ROA)"))
    return panel_regression(rows.select("CALLYMD", "CERT", "ROA", F.log("ASSET").alias("SIZE"),
                                        (100.0 * F.col("EQ") / F.col("ASSET")).alias("CAPITAL")), "ROA", ["SIZE", "CAPITAL"])
