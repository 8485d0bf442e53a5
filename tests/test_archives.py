"""Zip archives round-trip through the archive reader exactly."""

import datetime as dt
import os
import shutil
import zipfile
from collections import defaultdict

from quarterlake.plans import export_jobs
from quarterlake.sources.archives import read_release
from quarterlake.sources.zip_source import ReleaseZips
from quarterlake.streaming.stream_jobs import zip_folder_stream


def _write_archives(spark, src_root, folder):
    listing = spark.read.parquet(f"{src_root}/release_members.parquet").collect()
    lines = spark.read.parquet(f"{src_root}/release_lines.parquet").collect()
    by_member = defaultdict(list)
    for r in lines:
        by_member[(r["archive"], r["member"])].append((r["line_no"], bytes(r["line"])))
    per_archive = defaultdict(list)
    for r in listing:
        per_archive[r["archive"]].append(r)
    for archive, members in per_archive.items():
        with zipfile.ZipFile(os.path.join(folder, archive), "w") as zf:
            for m in sorted(members, key=lambda r: r["member_order"]):
                info = zipfile.ZipInfo(m["member"], date_time=m["modified"].timetuple()[:6])
                body = b"\n".join(b for _, b in sorted(by_member.get((archive, m["member"]), [])))
                zf.writestr(info, body)
    return listing, by_member


def test_release_round_trip(spark, odd, tmp_path):
    listing, by_member = _write_archives(spark, odd, str(tmp_path))
    got_listing, got_lines = read_release(spark, str(tmp_path))
    want = sorted((r["archive"], r["member_order"], r["member"]) for r in listing
                  if r["archive"].startswith("ris") and r["archive"].endswith(".zip"))
    got = sorted((r["archive"], r["member_order"], r["member"]) for r in got_listing.collect())
    assert got == want
    for r in got_listing.collect():
        orig = next(x for x in listing if (x["archive"], x["member"]) == (r["archive"], r["member"]))
        assert abs(r["modified"] - orig["modified"]) <= dt.timedelta(seconds=2)
    read = defaultdict(list)
    for r in got_lines.collect():
        read[(r["archive"], r["member"])].append((r["line_no"], bytes(r["line"])))
    for key, rows in by_member.items():
        if not key[0].startswith("ris"):
            continue
        assert [b for _, b in sorted(read[key])] == [b for _, b in sorted(rows)], key
        assert sorted(n for n, _ in read[key]) == list(range(1, len(rows) + 1))


def test_build_from_archives_equals_build_from_tables(spark, odd, tmp_path):
    from quarterlake.plans import export_jobs as ej
    zips = tmp_path / "zips"
    zips.mkdir()
    _write_archives(spark, odd, str(zips))
    listing, lines = read_release(spark, str(zips))
    panel = spark.read.parquet(f"{odd}/bank_panel.parquet")
    from_zip = ej.build_panel(listing, lines, panel, str(tmp_path / "a")).written
    t_listing = spark.read.parquet(f"{odd}/release_members.parquet")
    t_lines = spark.read.parquet(f"{odd}/release_lines.parquet")
    from_tables = ej.build_panel(t_listing, t_lines, panel, str(tmp_path / "b")).written
    key = lambda df: sorted(tuple(str(v) for v in r) for r in df.collect())
    assert from_zip.columns == from_tables.columns
    assert key(from_zip) == key(from_tables)


def test_zip_source_reads_what_filters_leave(spark, odd, tmp_path):
    _write_archives(spark, odd, str(tmp_path))
    _, lines = read_release(spark, str(tmp_path))
    spark.dataSource.register(ReleaseZips)
    rows = lambda df: sorted((r.archive, r.member, r.line_no, bytes(r.line)) for r in df.collect())
    wanted = rows(lines)
    assert rows(spark.read.format("release_zips").load(str(tmp_path))) == wanted
    archive, member = wanted[len(wanted) // 2][:2]
    (tmp_path / "ris_broken.zip").write_bytes(b"no archive")  # made up: opening it would fail
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    try:
        source = spark.read.format("release_zips").option("pushdown", "true").load(str(tmp_path))
        for test, kept in ((f"archive = '{archive}' and member = '{member}'", lambda r: r[:2] == (archive, member)),
                           (f"archive in ('{archive}', 'x') and line_no < 3", lambda r: r[0] == archive and r[2] < 3),
                           (f"archive = '{archive}' and member like '%.csv'", lambda r: r[0] == archive and r[1].endswith(".csv")),
                           ("archive = 'none'", lambda r: False)):
            assert rows(source.where(test)) == [r for r in wanted if kept(r)], test
    finally:
        spark.conf.unset("spark.sql.python.filterPushdown.enabled")


def test_quarters_are_exported_as_archives_arrive(spark, odd, tmp_path):
    zips, folder = tmp_path / "zips", tmp_path / "arrived"
    zips.mkdir(), folder.mkdir()
    _write_archives(spark, odd, str(zips))
    stream = lambda: zip_folder_stream(spark, str(folder), str(tmp_path / "store"), str(tmp_path / "out"))
    rows = lambda df: sorted(tuple(str(r[c]) for c in sorted(df.columns)) for r in df.collect())
    assert stream().count() == 0
    arrived = []
    for archive in sorted(zips.glob("ris*.zip"), reverse=True)[:2]:
        shutil.copy(archive, folder)
        arrived.append(stream().select("CALLYMD").distinct().count())
    assert 0 < arrived[0] <= arrived[1]
    assert rows(stream()) == rows(stream())
    once = tmp_path / "once"
    whole = zip_folder_stream(spark, str(zips), str(once), str(tmp_path / "out2"))
    assert rows(whole) == rows(export_jobs.export_zip_folder(spark, str(zips), str(tmp_path / "other")).written)
