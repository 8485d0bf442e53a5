"""Guarded appends: hand cases, and agreement with a sequential replay.

The hand-made batches below are made up for the test.
"""

import datetime as dt

import pytest

from brute_append import replay
from quarterlake.operators import append
from quarterlake.plans import append_jobs

D = dt.date
Q1, Q2 = D(2020, 3, 31), D(2020, 6, 30)
SCHEMA = ("batch_id bigint, part string, submitted_at timestamp_ntz, CALLYMD date, "
          "CERT bigint, ASSET bigint, DEPDOM bigint, EQ bigint, AASLRIND string")


def batch(bid, part, minute, rows):
    t = dt.datetime(2024, 1, 1, 0, minute)
    return [(bid, part, t, q, c, a, None, None, flag) for q, c, a, flag in rows]


@pytest.fixture
def stored(spark):
    return spark.createDataFrame([(Q1, 1), (Q1, 2)], "CALLYMD date, CERT bigint")


def outcomes(spark, stored, rows, mitigate=False):
    df = spark.createDataFrame(rows, SCHEMA)
    out, appended = append.guarded_append(df, stored, mitigate)
    return ({r["batch_id"]: (r["outcome"], r["n_keys"], r["n_stored"], r["n_appended"])
             for r in out.collect()}, appended)


def test_hand_cases(spark, stored):
    rows = (batch(1, "fts", 1, [(Q2, 1, 10, None), (Q2, 2, 20, None)])
            + batch(2, "FTS", 2, [(Q1, 1, 10, None)])
            + batch(3, "fts", 3, [(Q1, 2, 20, None), (Q1, 3, 30, None)])
            + batch(4, "merg", 4, [(Q1, 9, 90, None)])
            + batch(5, " fts", 5, [(Q1, 8, 80, None)])
            + batch(6, "fts", 6, [(Q1, 4, 40, None), (Q1, 4, 41, None)])
            + batch(7, "fts", 7, [(Q1, None, 1, None)])
            + batch(8, "fts", 8, [(Q2, 1, 10, None), (Q2, 2, 20, None)])
            + batch(9, "fts", 0, [(Q2, 2, 99, "Y")]))
    got, _ = outcomes(spark, stored, rows)
    assert got == {9: ("appended", 1, 0, 1), 1: ("conflict", 2, 1, 0), 2: ("replay", 1, 1, 0),
                   3: ("conflict", 2, 1, 0), 4: ("rejected", 1, 0, 0), 5: ("rejected", 1, 0, 0),
                   6: ("conflict", 1, 0, 0), 7: ("replay", 0, 0, 0), 8: ("conflict", 2, 1, 0)}
    mit, appended = outcomes(spark, stored, rows, mitigate=True)
    assert mit[3] == ("mitigated", 2, 1, 1) and mit[1] == ("mitigated", 2, 1, 1)
    assert mit[8] == ("replay", 2, 2, 0)
    assert sorted((r["batch_id"], r["CERT"]) for r in appended.collect()) == [(1, 1), (3, 3), (9, 2)]


def test_chain_of_shared_keys(spark, stored):
    # batch 2 appends, so 3 (sharing a key with 2) conflicts, so 4 (sharing
    # only with 3) appends: decided over several rounds.
    rows = (batch(2, "fts", 2, [(Q2, 5, 1, None)])
            + batch(3, "fts", 3, [(Q2, 5, 1, None), (Q2, 6, 1, None)])
            + batch(4, "fts", 4, [(Q2, 6, 1, None), (Q2, 7, 1, None)]))
    got, _ = outcomes(spark, stored, rows)
    assert {k: v[0] for k, v in got.items()} == {2: "appended", 3: "conflict", 4: "appended"}


@pytest.mark.parametrize("mitigate", [False, True])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_sequential_replay(spark, data_root, folder, mitigate):
    root = f"{data_root}/{folder}"
    batches = spark.read.parquet(f"{root}/fts_batches.parquet")
    panel = spark.read.parquet(f"{root}/bank_panel.parquet").select("CALLYMD", "CERT")
    stored_keys = {(r[0], r[1]) for r in panel.distinct().collect()}
    want, want_rows = replay([r.asDict() for r in batches.collect()], stored_keys, mitigate)
    out, rows = append.guarded_append(batches, panel, mitigate)
    got = {r["batch_id"]: (r["outcome"], r["n_keys"], r["n_stored"], r["n_appended"])
           for r in out.collect()}
    assert got == want
    cols = ["batch_id", "CALLYMD", "CERT", "ASSET", "DEPDOM", "EQ", "AASLRIND"]
    assert sorted(tuple(r) for r in rows.select(*cols).collect()) == sorted(want_rows)


def test_part_table_gains_column(spark, sf001):
    table = append_jobs.fts_table_after_append(spark, sf001)
    assert table.columns == ["CALLYMD", "CERT", "ASSET", "DEPDOM", "EQ", "AASLRIND", "batch_id"]
    old = table.where("batch_id IS NULL")
    assert old.where("AASLRIND IS NOT NULL").count() == 0
    n_panel = spark.read.parquet(f"{sf001}/bank_panel.parquet").select(
        "CALLYMD", "CERT", "ASSET", "DEPDOM", "EQ").distinct().count()
    assert old.count() == n_panel
