"""Streaming jobs fed in several shuffled micro-batches end where the batch jobs do."""

import os

import pytest

from compare import canon
from quarterlake.operators import append, concentration, ownership, summary
from quarterlake.streaming import stream_jobs as sj


def split_table(spark, src, name, folder, parts=4):
    """Write a table as ``parts`` files of shuffled rows, to stream one by one."""
    df = spark.read.parquet(f"{src}/{name}.parquet")
    shuffled = df.orderBy(df.columns[1], df.columns[0]).repartition(parts)
    for i in range(parts):
        piece = shuffled.where(f"spark_partition_id() = {i}")
        piece.coalesce(1).write.mode("overwrite").parquet(os.path.join(folder, f"_tmp{i}"))
        f = [x for x in os.listdir(os.path.join(folder, f"_tmp{i}")) if x.endswith(".parquet")][0]
        os.rename(os.path.join(folder, f"_tmp{i}", f), os.path.join(folder, f"{name}-{i}.parquet"))
    return df


@pytest.fixture(scope="module")
def split_panel(spark, sf001, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("panel_stream"))
    df = split_table(spark, sf001, "bank_panel", folder)
    return folder, df


def rows(df):
    return canon([tuple(r) for r in df.collect()])


def test_summary_and_hhi(spark, split_panel, tmp_path):
    folder, panel = split_panel
    s = sj.industry_summary_stream(sj.table_stream(spark, folder, "bank_panel", 1), str(tmp_path / "s"))
    assert rows(s) == rows(summary.industry_summary(panel))
    h = sj.deposit_hhi_stream(sj.table_stream(spark, folder, "bank_panel", 1), str(tmp_path / "h"))
    assert rows(h) == rows(concentration.deposit_hhi(panel))


def test_ownership_changes(spark, split_panel, tmp_path):
    folder, panel = split_panel
    o = sj.ownership_changes_stream(sj.table_stream(spark, folder, "bank_panel", 1), str(tmp_path))
    assert rows(o) == rows(ownership.ownership_changes(panel))


def test_guarded_append(spark, sf001, tmp_path):
    folder = str(tmp_path / "in")
    os.makedirs(folder)
    batches = split_table(spark, sf001, "fts_batches", folder)
    stored = spark.read.parquet(f"{sf001}/bank_panel.parquet").select("CALLYMD", "CERT")
    got = sj.guarded_append_stream(sj.table_stream(spark, folder, "fts_batches", 1), stored,
                                   str(tmp_path / "out"))
    want, _ = append.guarded_append(batches, stored)
    assert rows(got) == rows(want)


def test_ownership_changes_with_quarters_out_of_order(spark, sf001, tmp_path):
    """Quarter ranges arrive in the order 3, 1, 4, 2; every boundary between
    ranges and every change of the latest quarter must be brought up to date."""
    panel = spark.read.parquet(f"{sf001}/bank_panel.parquet")
    quarters = sorted(r[0] for r in panel.select("CALLYMD").distinct().collect())
    k = len(quarters) // 4
    chunks = [quarters[:k], quarters[k:2 * k], quarters[2 * k:3 * k], quarters[3 * k:]]
    folder = tmp_path / "in"
    folder.mkdir()
    for i, c in enumerate([chunks[2], chunks[0], chunks[3], chunks[1]]):
        piece = panel.where(panel.CALLYMD.isin(c)).coalesce(1)
        piece.write.parquet(str(tmp_path / f"_p{i}"))
        f = [x for x in os.listdir(tmp_path / f"_p{i}") if x.endswith(".parquet")][0]
        os.rename(tmp_path / f"_p{i}" / f, folder / f"bank_panel-{i}.parquet")
    got = sj.ownership_changes_stream(sj.table_stream(spark, str(folder), "bank_panel", 1),
                                      str(tmp_path / "out"))
    assert rows(got) == rows(ownership.ownership_changes(panel))


def test_archive_checks_in_pieces(spark, sf001, tmp_path):
    from quarterlake.operators.export import keyed_rows, quarter_checks
    from quarterlake.sources import release as rel
    folder = tmp_path / "in"
    folder.mkdir()
    lines = split_table(spark, sf001, "release_lines", str(folder))
    listing = spark.read.parquet(f"{sf001}/release_members.parquet")
    got = sj.archive_checks_stream(sj.table_stream(spark, str(folder), "release_lines", 1),
                                   listing, str(tmp_path / "out"))
    facts = rel.source_facts(listing, lines)
    want = quarter_checks(keyed_rows(lines, facts), facts).select(
        "quarter_end", "single_date", "date_matches", "keys_ok")
    assert rows(got) == rows(want)


def test_stream_reads_a_table_that_is_a_folder(spark, sf001, tmp_path):
    panel = spark.read.parquet(f"{sf001}/bank_panel.parquet")
    panel.repartition(3).write.parquet(f"{tmp_path}/bank_panel.parquet")
    streamed = sj.stream_deposit_hhi(spark, str(tmp_path))
    assert sorted(map(str, streamed.collect())) == sorted(map(str, sj.stream_deposit_hhi(spark, sf001).collect()))


def test_panel_ingest_waits_for_the_whole_release(spark, data_root, tmp_path):
    """Each member's lines arrive in two halves; the first must write nothing."""
    from quarterlake.plans import export_jobs
    root = f"{data_root}/sf0.001"
    lines = spark.read.parquet(f"{root}/release_lines.parquet")
    listing = spark.read.parquet(f"{root}/release_members.parquet")
    panel = spark.read.parquet(f"{root}/bank_panel.parquet")
    table = f"{tmp_path}/in/release_lines.parquet"
    store, out = f"{tmp_path}/store", f"{tmp_path}/out"
    lines.where("line_no % 2 = 0").write.parquet(table)
    first = sj.panel_ingest_stream(sj.table_stream(spark, f"{tmp_path}/in", "release_lines"),
                                   listing, panel, store, out)
    assert first.count() == 0
    lines.where("line_no % 2 = 1").write.mode("append").parquet(table)
    got = sj.panel_ingest_stream(sj.table_stream(spark, f"{tmp_path}/in", "release_lines"),
                                 listing, panel, store, out, complete=True)
    want = export_jobs.build_panel(listing, lines, panel, f"{tmp_path}/batch").written
    assert got.columns == want.columns
    assert rows(got) == rows(want)
