"""The regression with bank and quarter effects against least squares with a column for
each bank and quarter."""

import numpy as np
import pytest

from quarterlake.operators.regression import panel_regression
from quarterlake.plans.research_jobs import profitability_regression


def plain(rows):
    """rows: (quarter, bank, outcome, variables...)."""
    quarters, banks = sorted({r[0] for r in rows}), sorted({r[1] for r in rows})
    dummies = np.array([[r[0] == q for q in quarters] + [r[1] == b for b in banks] for r in rows], float)
    values = np.array([r[2:] for r in rows], float)
    rest = values - dummies @ np.linalg.lstsq(dummies, values, rcond=None)[0]
    y, x = rest[:, 0], rest[:, 1:]
    slopes = np.linalg.lstsq(x, y, rcond=None)[0]
    score = np.array([x[own].T @ (y - x @ slopes)[own] for own in (np.array([r[1] == b for r in rows]) for b in banks)])
    inverse = np.linalg.inv(x.T @ x)
    return slopes, np.sqrt(np.diag(inverse @ score.T @ score @ inverse)), len(banks)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_coefficients(spark, data_root, folder):
    panel = spark.read.parquet(f"{data_root}/{folder}/bank_panel.parquet")
    rows = {(r.CALLYMD, r.CERT, r.ROA, r.ASSET, r.EQ) for r in panel.collect()
            if r.ASSET and r.ASSET > 0 and r.EQ is not None and r.ROA is not None}
    slopes, errors, n_banks = plain([(q, b, roa, np.log(a), 100 * e / a) for q, b, roa, a, e in rows])
    found = profitability_regression(spark, f"{data_root}/{folder}").collect()
    assert [(r.VARIABLE, r.N_ROWS, r.N_BANKS) for r in found] == [(v, len(rows), n_banks) for v in ("SIZE", "CAPITAL")]
    assert np.allclose([r.COEFFICIENT for r in found], slopes, rtol=1e-6)
    assert np.allclose([r.STD_ERROR for r in found], errors, rtol=1e-6)


def test_undetermined_coefficients_are_null(spark):
    made = lambda rows: panel_regression(spark.createDataFrame(rows, "day string, CERT long, y double, a double, b double")
                                         .selectExpr("date(day) CALLYMD", "*"), "y", ["a", "b"]).collect()
    rows = [(f"2000-{3 * q + 3:02d}-28", bank, float(q * bank), float(q * bank % 5), 0.0) for bank in range(6) for q in range(4)]
    fixed_in_bank = [(*r[:4], float(r[1])) for r in rows]
    for given, n in ((fixed_in_bank, 24), ([], 0), (fixed_in_bank[:1], 1)):
        assert [(r.COEFFICIENT, r.STD_ERROR, r.N_ROWS) for r in made(given)] == [(None, None, n)] * 2
