"""Export and load rules on small hand-made release files.

All names and values below are made up for the test.
"""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from quarterlake.operators import loader, part_tables, release_checks as rc
from quarterlake.plans import export_jobs as ej
from quarterlake.sources import release as rel

D = dt.date
T0 = dt.datetime(2024, 1, 1)
STRU = [b"CALLYMD,cert,NAME,RSSDID,RSSDHCD,RSSDHCR",
        '19840331,1,"Café Bank, N.A.",101,900,900'.encode("latin-1"),
        b"19840331,2,Second Bank,102,0,"]
FTS = [b"CERT,CALLYMD,ASSET,DEPDOM,EQ,NAME\r",
       b'2,19840331,"1,200","1,000",100,Other Name\r',
       b"3,19840331,300,,30,Third Bank\r"]


def release(spark, stru=STRU, fts=FTS):
    listing = [("ris_a.zip", 1, "ris8403/"), ("ris_a.zip", 2, "ris8403/stru8403.csv"),
               ("ris_a.zip", 3, "ris8403/FTS8403.CSV"), ("ris_a.zip", 4, "ris8403/merg8403.csv"),
               ("ris_a.zip", 5, "ris8403/notes.txt"), ("ris_b.zip", 1, "ris8403/fts8403.csv"),
               ("ris_b.zip", 2, "ris0003/fts0003.csv"), ("other.zip", 1, "ris8403/x8403.csv")]
    lst = spark.createDataFrame([(a, o, m, T0) for a, o, m in listing],
                                "archive string, member_order int, member string, modified timestamp_ntz")
    members = {("ris_a.zip", "ris8403/stru8403.csv"): stru,
               ("ris_a.zip", "ris8403/FTS8403.CSV"): fts,
               ("ris_a.zip", "ris8403/merg8403.csv"): [b"CERT,ACQCERT,MERGEYMD"],
               ("ris_a.zip", "ris8403/notes.txt"): [b"notes"],
               ("ris_b.zip", "ris8403/fts8403.csv"): [b"CERT,CALLYMD,ASSET", b"9,19840331,1"],
               ("ris_b.zip", "ris0003/fts0003.csv"): [b"CALLYMD,CERT,EQ,ASSET", b"20000331,7,5,50"],
               ("other.zip", "ris8403/x8403.csv"): [b"CERT,CALLYMD", b"8,19840331"]}
    rows = [(a, m, 10 * (i + 1), bytearray(line))
            for (a, m), ls in members.items() for i, line in enumerate(ls)]
    lines = spark.createDataFrame(rows, "archive string, member string, line_no bigint, line binary")
    return lst, lines


def test_manifest_and_sources(spark):
    lst, _ = release(spark)
    man = {(r["archive"], r["member"]): r for r in rel.archive_manifest(lst).collect()}
    assert ("other.zip", "ris8403/x8403.csv") not in man
    assert man[("ris_a.zip", "ris8403/")]["name"] is None
    assert man[("ris_a.zip", "ris8403/FTS8403.CSV")]["part"] == "fts"
    assert man[("ris_a.zip", "ris8403/merg8403.csv")]["is_merger"]
    assert not man[("ris_a.zip", "ris8403/notes.txt")]["is_csv"]
    src = {(r["archive"], r["member"]) for r in rel.source_members(rel.archive_manifest(lst)).collect()}
    assert src == {("ris_a.zip", "ris8403/stru8403.csv"), ("ris_a.zip", "ris8403/FTS8403.CSV"),
                   ("ris_b.zip", "ris0003/fts0003.csv")}


def test_export_outer_first_column_wins(spark, tmp_path):
    lst, lines = release(spark)
    res = ej.build_panel(lst, lines, None, str(tmp_path / "store"))
    rows = {r["CERT"]: r for r in res.written.collect() if r["CALLYMD"] == D(1984, 3, 31)}
    assert sorted(rows) == [1, 2, 3]
    assert rows[1]["NAME"] == "Café Bank, N.A."
    assert rows[2]["NAME"] == "Second Bank" and rows[2]["ASSET"] == 1200
    assert rows[2]["DEPDOM"] == 1000 and rows[2]["RSSDHCR"] is None
    assert rows[3]["NAME"] is None and rows[3]["DEPDOM"] is None
    again = ej.build_panel(lst, lines, None, str(tmp_path / "store"))
    assert again.quarters == [] and again.written.count() == 0


def test_load_inner_and_pruning(spark):
    lst, lines = release(spark)
    q = [D(1984, 3, 31)]
    both = loader.load_columns(lst, lines, q, ["ASSET", "RSSDID"])
    assert [r["CERT"] for r in both.collect()] == [2]
    only = loader.load_columns(lst, lines, q, ["asset", "NOPE"])
    assert only.columns == ["CALLYMD", "CERT", "ASSET"]
    assert sorted(r["CERT"] for r in only.collect()) == [2, 3]
    with pytest.raises(ValueError):
        loader.load_columns(lst, lines, q, ["CERT", "callymd"])
    with pytest.raises(ValueError):
        loader.load_columns(lst, lines, [D(1999, 12, 31)], ["ASSET"])


def test_checks_fail_on_dates_and_repeats(spark, tmp_path):
    bad_date = STRU[:2] + [b"19840630,2,Second Bank,102,0,"]
    lst, lines = release(spark, stru=bad_date)
    checks = {r["quarter_end"]: r for r in ej.build_panel(lst, lines, None, str(tmp_path / "a")).checks.collect()}
    assert not checks[D(1984, 3, 31)]["single_date"] and not checks[D(1984, 3, 31)]["date_matches"]
    repeated = FTS + [FTS[1]]
    lst, lines = release(spark, fts=repeated)
    res = ej.build_panel(lst, lines, None, str(tmp_path / "b"))
    checks = {r["quarter_end"]: r for r in res.checks.collect()}
    assert not checks[D(1984, 3, 31)]["keys_ok"]
    assert D(1984, 3, 31) not in res.quarters
    keys = rc.key_violations(rc.keyed_source_lines(lst, lines)).collect()
    assert [(r["CERT"], r["n"]) for r in keys] == [(2, 2)]


def test_encoding_settled_per_member(spark):
    lst, lines = release(spark)
    enc = {r["member"]: r for r in rc.member_encodings(lst, lines).collect()}
    assert enc["ris8403/stru8403.csv"]["encoding"] == "ISO-8859-1"
    assert enc["ris8403/FTS8403.CSV"]["encoding"] == "UTF-8"
    assert enc["ris8403/FTS8403.CSV"]["has_cr"]
    parsed = {(r["member"], r["line_no"]): r["fields"] for r in rc.parse_member_lines(lst, lines).collect()}
    assert parsed[("ris8403/stru8403.csv", 20)] == ["19840331", "1", "Café Bank, N.A.", "101", "900", "900"]
    assert parsed[("ris8403/FTS8403.CSV", 30)] == ["3", "19840331", "300", None, "30", "Third Bank"]


def test_part_tables_skip_replays_and_refuse_overlaps(spark, tmp_path):
    from quarterlake.operators import part_tables as pt
    lst, lines = release(spark)
    outcomes = {(r["archive"], r["member"]): r["outcome"]
                for r in pt.member_outcomes(lst, lines)[0].collect()}
    assert outcomes[("ris_a.zip", "ris8403/stru8403.csv")] == "appended"
    assert outcomes[("ris_a.zip", "ris8403/FTS8403.CSV")] == "appended"
    # the second archive's copy of the quarter holds a new bank only
    assert outcomes[("ris_b.zip", "ris8403/fts8403.csv")] == "appended"
    same = [b"CERT,CALLYMD,ASSET", b"2,19840331,5"]
    mixed = [b"CERT,CALLYMD,ASSET", b"2,19840331,5", b"4,19840331,6"]
    for body, want in ((same, "skipped"), (mixed, "refused")):
        lst2, lines2 = release(spark)
        extra = spark.createDataFrame(
            [("ris_b.zip", "ris8403/fts8403.csv", 10 * (i + 1), bytearray(b)) for i, b in enumerate(body)],
            lines2.schema)
        lines2 = lines2.where("NOT (archive = 'ris_b.zip' AND member = 'ris8403/fts8403.csv')").union(extra)
        got = {(r["archive"], r["member"]): r["outcome"]
               for r in pt.member_outcomes(lst2, lines2)[0].collect()}
        assert got[("ris_b.zip", "ris8403/fts8403.csv")] == want


def test_member_facts_are_counted_without_sorting_lines(spark):
    listing, lines = release(spark)[:2]
    facts = rel.member_facts(lines, rel.csv_members(rel.archive_manifest(listing)))
    assert {r.member: r.header[0] for r in facts.collect()}["ris8403/FTS8403.CSV"] == "CERT"
    steps = facts._jdf.queryExecution().toString().splitlines()
    assert not [s for s in steps if "SortAggregate" in s and "count(" in s]


def test_members_are_judged_by_stored_keys(spark, monkeypatch):
    judged, rounds = [], part_tables.first_live_rounds
    monkeypatch.setattr(part_tables, "first_live_rounds", lambda pairs, key: judged.append(pairs) or rounds(pairs, key))
    part_tables.member_outcomes(*release(spark)[:2])
    assert any("member_keys" in file for file in judged[0].inputFiles())


def test_equal_requests_share_their_answers(spark):
    asked = spark.createDataFrame([(i, "1984Q1", None, ["asset", "EQ"]) for i in (1, 2, 3)],
                                  "request_id bigint, start_label string, end_label string, columns array<string>")
    answers = loader.serve_requests(asked, *release(spark)[:2])
    assert sorted((r.request_id, r.CERT, r["values"]["ASSET"]) for r in answers.collect()) == [
        (i, cert, asset) for i in (1, 2, 3) for cert, asset in ((2, "1,200"), (3, "300"))]
    assert "explode(requests" in answers._jdf.queryExecution().toString()


def test_keys_are_counted_in_tasks_of_bounded_size(spark):
    keyed = spark.range(3000).select((F.col("id") % 2).cast("string").alias("member"), (F.col("id") % 2998).alias("CERT"))
    facts = spark.createDataFrame([("0", 1500), ("1", 1500)], "member string, n_lines bigint")
    counted = rc.lines_per_key(keyed, facts, ["member", "CERT"], task_lines=300)
    tasks = counted.groupBy(F.spark_partition_id()).agg(F.sum("n").alias("n")).collect()
    assert sum(r["n"] for r in tasks) == 3000 and max(r["n"] for r in tasks) < 600
    assert sorted(counted.where("n > 1").collect()) == [("0", 0, 2), ("1", 1, 2)]
    # The lines go to their tasks as they are; no task holds the keys of a file split.
    plan = counted._jdf.queryExecution().executedPlan().toString()
    assert "HashAggregate" not in plan[plan.index("Exchange"):]
