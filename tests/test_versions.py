"""Later copies of release files: versions of the panel, refreshes and part tables.

The small releases here are made up for the tests."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from quarterlake.plans import export_jobs, refresh_jobs
from quarterlake.session import work_dir
from quarterlake.sources import panel_store as ps

DAY = [dt.datetime(2022, 1, d) for d in range(1, 6)]
HEAD = "CERT,CALLYMD,ASSET,DEPDOM,EQ,NETINC"


def release(spark, files):
    """Listing and lines of (archive, member, modified, text lines)."""
    listing = [(a, i, m, t) for i, (a, m, t, _) in enumerate(files, 1)]
    lines = [(a, m, 10 * k, line.encode()) for a, m, _, own in files for k, line in enumerate(own)]
    return (spark.createDataFrame(listing, "archive string, member_order int, member string, modified timestamp_ntz"),
            spark.createDataFrame(lines, "archive string, member string, line_no long, line binary"))


def fts(*rows, date="20211231"):
    return [HEAD, *[f"{cert},{date},{asset},1,2,3.5" for cert, asset in rows]]


@pytest.fixture
def copies(spark):
    return [("ris1.zip", "ris2112/fts2112.csv", DAY[0], fts((1, 10), (2, 20))),
            ("ris2.zip", "RIS2112/FTS2112.csv", DAY[1], fts((2, 20), (1, 10))),  # the same in another order
            ("ris3.zip", "ris2112/fts2112.csv", DAY[2], fts((1, 11), (2, 20), (3, 30))),
            ("ris4.zip", "ris2112/fts2112.csv", DAY[3], fts((1, 12), date="20210930")),  # fails the date check
            ("ris5.zip", "ris2112/fts2112.csv", DAY[4], fts((1, 11), (3, 30)))]


def test_versions_follow_the_newest_copies(spark, copies):
    found = refresh_jobs.versions.panel_versions(*release(spark, copies))
    assert sorted((r.CERT, r.ASSET, r.known_from, r.known_until or DAY[0], r.DEPDOM, r.EQ, r.NETINC) for r in found.collect()) == [
        (1, 10, DAY[0], DAY[2], 1, 2, 3.5), (1, 11, DAY[2], DAY[3], 1, 2, 3.5), (1, 11, DAY[4], DAY[0], 1, 2, 3.5),
        (2, 20, DAY[0], DAY[3], 1, 2, 3.5), (3, 30, DAY[2], DAY[3], 1, 2, 3.5), (3, 30, DAY[4], DAY[0], 1, 2, 3.5)]


def test_figures_known_before_a_restatement_are_those_exported_then(spark, data_root):
    root, then = os.path.join(data_root, "sf0.001"), dt.datetime(2025, 8, 1)
    listing, lines = (spark.read.parquet(f"{root}/release_{t}.parquet") for t in ("members", "lines"))
    known = refresh_jobs.panel_versions(spark, root).where((F.col("known_from") <= F.lit(then)) & (
        F.col("known_until").isNull() | (F.col("known_until") > F.lit(then))))
    old = listing.where(F.col("modified") <= F.lit(then))
    exported = export_jobs.build_panel(old, lines, None, work_dir(spark, "known_then")).written
    columns = ["CALLYMD", "CERT", "ASSET", "DEPDOM", "EQ", F.col("NETINC").cast("double")]
    assert sorted(map(str, known.select(columns).collect())) == sorted(map(str, exported.select(columns).collect()))


def test_refresh_writes_only_changed_quarters(spark, copies):
    other = ("ris1.zip", "ris2109/fts2109.csv", DAY[0], fts((7, 70), date="20210930"))
    store = work_dir(spark, "refresh_test")
    first = release(spark, [copies[0], other])
    export_jobs.build_panel(*first, None, store)
    refresh_jobs.remember_export(*first, store)
    assert refresh_jobs.refresh_panel(*release(spark, [copies[0], other, copies[1]]), store).quarters == []
    newer = release(spark, [other, *copies[:3]])
    assert refresh_jobs.refresh_panel(*newer, store).quarters == [dt.date(2021, 12, 31)]
    assert refresh_jobs.refresh_panel(*newer, store).quarters == []
    rows = lambda: sorted((r.CERT, r.ASSET) for r in ps.read_store(spark, store).collect())
    assert rows() == [(1, 11), (2, 20), (3, 30), (7, 70)]
    assert refresh_jobs.refresh_panel(*release(spark, [other, *copies[:4]]), store).quarters == []
    assert rows() == [(1, 11), (2, 20), (3, 30), (7, 70)]


def test_part_tables_never_hold_a_key_twice(spark, copies):
    out = work_dir(spark, "part_tables_test")
    later = ("ris_b.zip", *copies[0][1:])
    export_jobs.export_part_tables(*release(spark, [later]), out)
    both = [("ris_a.zip", *copies[0][1:]), later, ("ris_c.zip", "ris2109/fts2109.csv", DAY[0], fts((7, 70), date="20210930"))]
    stored = export_jobs.export_part_tables(*release(spark, both), out)
    assert sorted((r.CERT, r.archive) for r in stored.collect()) == [(1, "ris_b.zip"), (2, "ris_b.zip"), (7, "ris_c.zip")]
    assert export_jobs.export_part_tables(*release(spark, both), out).count() == 3
