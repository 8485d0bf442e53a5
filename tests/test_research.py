"""Takeovers, renamed columns, renumbered banks and unit errors against plain Python.

Banks and columns are made up for the tests."""

import datetime as dt
import random
from statistics import median

from pyspark.sql import functions as F

from quarterlake.operators.bank_sketches import add_quarter_sketches, common_banks
from quarterlake.operators.column_matching import match_renamed_columns
from quarterlake.operators.peers import peer_ranks
from quarterlake.operators.relinking import relink_renumbered_banks
from quarterlake.operators.takeovers import bank_successors
from quarterlake.operators.unit_shifts import unit_shifts
from quarterlake.session import work_dir


def follow(cert, buyer):
    seen, steps = {cert}, 0
    while buyer.get(cert) is not None:
        cert, steps = buyer[cert], steps + 1
        if cert in seen:
            return None, None, True
        seen.add(cert)
    return (cert if steps else None), steps, False


def test_successors_of_long_chains_and_circles(spark):
    draw = random.Random(3)
    buyer = {i: i + 1 for i in range(1, 70)} | {100: 101, 101: 102, 102: 100, 103: 100, 104: 104, 105: None, 106: 105}
    buyer |= {i: draw.choice([None, *range(200, 300)]) for i in range(200, 280)}
    rows = bank_successors(spark.createDataFrame(list(buyer.items()), "CERT long, ACQCERT long")).collect()
    assert {r.CERT: (r.SUCCESSOR, r.STEPS, r.ENDLESS) for r in rows} == {c: follow(c, buyer) for c in buyer}
    assert len(rows) == len(buyer)
    assert bank_successors(spark.createDataFrame([], "CERT long, ACQCERT long")).count() == 0


def quarters(n, year=2000):
    ends = ((3, 31), (6, 30), (9, 30), (12, 31))
    return [dt.date(year + k // 4, *ends[k % 4]) for k in range(n)]


def test_columns_keep_their_meaning_whatever_their_names(spark):
    draw, old, new = random.Random(4), [], []
    for bank in range(40):
        size, rate, town = draw.lognormvariate(12, 2), draw.uniform(0.2, 2), draw.choice("ABCDEFGH")
        for k, day in enumerate(quarters(16)):
            size *= draw.uniform(0.98, 1.04)
            row = (day, bank, int(size), int(size * rate * 0.01 * (k % 4 + 1)) or None, f"{town} town " if k % 3 else f"{town} TOWN")
            (old if k < 8 else new).append(row)
    before = spark.createDataFrame(old, "CALLYMD date, CERT long, size long, income long, town string")
    after = spark.createDataFrame(new, "CALLYMD date, CERT long, x1 long, x2 long, x3 string")
    assert dict(match_renamed_columns(before, after.select("x3", "CERT", "x2", "x1", "CALLYMD")).collect()) == {
        "size": "x1", "income": "x2", "town": "x3"}


def test_a_renumbered_bank_is_linked_and_others_are_not(spark):
    days, rows = quarters(12), []

    def bank(cert, name, city, asset, days):
        rows.extend((d, cert, name, city, "TX", "N", asset + k, asset // 2, asset // 10, None, 9) for k, d in enumerate(days))
    bank(1, "First Bank", "Waco", 50_000, days[:6])
    bank(901, "FIRST  BANK", "Waco", 50_900, days[6:])
    bank(2, "Plains State Bank", "Lubbock", 900_000, days[:6])  # closes for good
    bank(903, "Gulf Savings", "Houston", 51_000, days[6:])  # is new
    bank(4, "Steady Bank", "Waco", 50_100, days)
    panel = spark.createDataFrame(rows, "CALLYMD date, CERT long, NAME string, CITY string, STALP string, BKCLASS string, "
                                        "ASSET long, DEP long, EQ long, LNLSNET long, NUMEMP long")
    assert relink_renumbered_banks(panel).collect() == [(1, 901)]
    assert relink_renumbered_banks(panel.where("CERT = 4")).count() == 0


def test_unit_shifts_compare_medians(spark):
    days, draw = quarters(6), random.Random(5)
    rows = [(d, c, int(draw.lognormvariate(9, 1)) * (1000 if k in (2, 3) else 1), None if k == 4 else -5 + c)
            for k, d in enumerate(days) for c in range(8)]
    found = unit_shifts(spark.createDataFrame(rows, "CALLYMD date, CERT long, a long, b long"), ("a", "b")).collect()
    middle = [median(r[2] for r in rows if r[0] == d) for d in days]
    assert 300 < middle[2] / middle[1] < 3000
    assert sorted(map(tuple, found)) == [(days[2], "a", 1000.0), (days[4], "a", 0.001)]


def test_summaries_are_bounded_and_added_for_new_quarters_only(spark):
    a, b, c = quarters(3)
    rows = spark.range(120_000).withColumn("CALLYMD", F.explode(F.expr(
        f"if(id < 60000, array(date'{a}'), if(id < 80000, array(date'{a}', date'{b}'), array(date'{b}')))"))) \
        .withColumnRenamed("id", "CERT")
    store = work_dir(spark, "sketches_test")
    first = add_quarter_sketches(rows, store)
    before = {r.CALLYMD: bytes(r.banks) for r in first.collect()}
    assert all(len(s) < 140_000 for s in before.values())
    found, = common_banks(first).collect()
    assert (found.QUARTER_A, found.QUARTER_B) == (a, b) and abs(found.COMMON - 20_000) < 0.05 * 120_000
    more = add_quarter_sketches(rows.union(spark.createDataFrame([(-1, c)], "CERT long, CALLYMD date")), store)
    after = {r.CALLYMD: bytes(r.banks) for r in more.collect()}
    assert set(after) == {a, b, c} and before.items() <= after.items()
    assert {r.COMMON for r in common_banks(more).where(F.col("QUARTER_B") == c).collect()} == {0}


def test_peers_are_counted_across_groups(spark):
    draw = random.Random(5)
    day = dt.date(2020, 3, 31)
    banks = [(day, i, draw.choice([1, 2, 5, 40, 41, 300, draw.randrange(1, 400)]),
              draw.choice([None, -0.5, 0.0, 0.25, draw.random()])) for i in range(300)]
    want = {}
    for _, cert, size, ratio in banks:
        peers = [r for _, c, s, r in banks if c != cert and size <= 2 * s and s <= 2 * size]
        known = [r for r in peers if r is not None]
        rank = None if ratio is None or not known else 50 * sum((r < ratio) + (r <= ratio) for r in known) / len(known)
        want[cert] = (len(peers), rank)
    panel = spark.createDataFrame(banks, "CALLYMD date, CERT bigint, ASSET bigint, ROA double")
    for group_banks in (20, 1000):
        got = peer_ranks(panel, ["ROA"], group_banks).collect()
        assert len(got) == len(banks) and {r.CERT: (r.N_PEERS, r.ROA_RANK) for r in got} == want
