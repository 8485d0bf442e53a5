"""Panel analyses on a small hand-checked panel.

The banks, ids and amounts are made up for the test; the expected values
were worked out by hand.
"""

import datetime as dt

import pytest

from quarterlake.operators import concentration, ownership, summary

D = dt.date
COLS = "CALLYMD date, CERT bigint, RSSDID bigint, RSSDHCD bigint, RSSDHCR bigint, " \
       "ASSET bigint, DEPDOM bigint, EQ bigint"
ROWS = [
    (D(2011, 6, 30), 1, 101, 900, 900, 500, 400, 50),
    (D(2011, 6, 30), 2, 102, None, None, 300, 300, 30),
    (D(2011, 6, 30), 3, 103, 0, 0, 100, 200, 10),
    (D(2011, 6, 30), 4, 104, 800, None, 100, 100, 10),
    (D(2011, 9, 30), 1, 101, 900, 900, 500, 400, 50),
    (D(2011, 9, 30), 2, 102, 900, 900, 300, 200, 30),
    (D(2011, 9, 30), 3, 103, 0, 0, 100, 100, 10),
    (D(2011, 9, 30), 4, 104, 800, None, 100, 100, 10),
    (D(2011, 9, 30), 5, None, None, None, 100, 100, None),
    (D(2011, 9, 30), 6, 106, 0, 0, 100, 100, 0),
    (D(2011, 12, 31), 1, 101, 900, 900, 600, 500, 0),
    (D(2011, 12, 31), 2, 102, 900, 900, 200, 300, 0),
    (D(2011, 12, 31), 3, 103, 700, 700, 100, 100, 0),
    (D(2011, 12, 31), 5, None, None, None, 100, 100, None),
    (D(2011, 12, 31), 6, 106, 0, 0, 100, None, 0),
]


@pytest.fixture
def panel(spark):
    return spark.createDataFrame(ROWS, COLS)


def test_industry_summary(panel):
    got = [tuple(r) for r in summary.industry_summary(panel).collect()]
    assert got == [
        (D(2011, 6, 30), 1000, 1000, 100, 4, 4, 10.0, 1.0),
        (D(2011, 9, 30), 1200, 1000, 100, 6, 4, 12.0, 1.5),
        (D(2011, 12, 31), 1100, 1000, 0, 5, 4, None, 1.25),
    ]


def test_deposit_hhi_and_shares(panel):
    got = {r[0]: r[1] for r in concentration.deposit_hhi(panel).collect()}
    assert got == pytest.approx({D(2011, 9, 30): 4200.0, D(2011, 12, 31): 6600.0})
    shares = {(r[0], r[1]): r[2] for r in concentration.owner_market_share(panel).collect()}
    assert shares[(D(2011, 9, 30), 900)] == pytest.approx(60.0)
    assert shares[(D(2011, 9, 30), 0)] == pytest.approx(20.0)
    assert shares[(D(2011, 9, 30), None)] == pytest.approx(10.0)
    for q in (D(2011, 9, 30), D(2011, 12, 31)):
        assert sum(v for (d, _), v in shares.items() if d == q) == pytest.approx(100.0)


def test_ownership_changes(panel):
    got = [(r["CALLYMD"], r["CERT"], r["top_RSSD"], r["top_RSSD_next"], r["CALLYMD_next"],
            r["top_RSSD_next_bankcnt"], r["exists_next"])
           for r in ownership.ownership_changes(panel).collect()]
    assert got == [
        (D(2011, 6, 30), 2, 102, 900, D(2011, 9, 30), 2, True),
        (D(2011, 9, 30), 3, 103, 700, D(2011, 12, 31), 1, True),
        (D(2011, 9, 30), 4, 800, None, D(2011, 12, 31), None, False),
        (D(2011, 9, 30), 5, None, None, D(2011, 12, 31), None, True),
    ]


def test_ownership_changes_across_a_missing_quarter(spark):
    gap = spark.createDataFrame([r for r in ROWS if r[0] != D(2011, 9, 30)], COLS)
    got = [(r["CERT"], r["top_RSSD_next"], r["top_RSSD_next_bankcnt"], r["exists_next"])
           for r in ownership.ownership_changes(gap).collect()]
    assert got == [(1, None, None, None), (2, None, None, None),
                   (3, None, None, None), (4, None, None, None)]


def test_tenure_runs_cover_all_rows(panel):
    runs = ownership.holder_tenure_spans(panel).collect()
    assert sum(r["n_quarters"] for r in runs) == len(ROWS)
    bank1 = [r for r in runs if r["CERT"] == 1]
    assert len(bank1) == 1 and bank1[0]["n_quarters"] == 3
