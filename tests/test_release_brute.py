"""Release jobs against a plain-Python reading of the same tables."""

import pytest

from brute_release import build, column_types, decoded, source_members
from quarterlake.operators import release_checks as rc
from quarterlake.plans import export_jobs as ej


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def release(request, spark, data_root):
    root = f"{data_root}/{request.param}"
    listing = spark.read.parquet(f"{root}/release_members.parquet")
    lines = spark.read.parquet(f"{root}/release_lines.parquet")
    panel = spark.read.parquet(f"{root}/bank_panel.parquet")
    return listing, lines, panel, listing.collect(), lines.collect()


def test_encodings_and_headers(release):
    listing, lines, _, lrows, xrows = release
    dec = decoded(xrows)
    enc = {(r["archive"], r["member"]): r["encoding"]
           for r in rc.member_encodings(listing, lines).collect()}
    for k, (_, _, e) in dec.items():
        if k in enc:
            assert enc[k] == ("UTF-8" if e == "utf-8" else "ISO-8859-1"), k
    cat = sorted((r["archive"], r["member"], r["position"], r["column"])
                 for r in rc.column_catalog(listing, lines).collect())
    csv_members = {(r["archive"], r["member"]) for r in lrows
                   if r["archive"].startswith("ris") and r["archive"].endswith(".zip")
                   and "/" in r["member"].strip() and "csv" in r["member"].strip().split("/", 1)[1].lower()
                   and "merg" not in r["member"].lower()}
    want = sorted((a, m, i + 1, c) for (a, m), (h, _, _) in dec.items() if (a, m) in csv_members
                  for i, c in enumerate(h))
    assert cat == want


def test_column_types(release):
    listing, lines, _, lrows, xrows = release
    dec = decoded(xrows)
    values = {}
    for members in source_members(lrows).values():
        for _, a, m, _ in members:
            header, rows, _ = dec[(a, m)]
            for _, f in rows:
                for i, c in enumerate(header):
                    values.setdefault(c, []).append(f[i] if i < len(f) else None)
    want = column_types(values)
    got = {r["column"]: (r["type"], r["n_values"], r["n_null"])
           for r in rc.infer_column_types(listing, lines).collect()}
    assert got == {c: (t, sum(v is not None for v in values[c]), sum(v is None for v in values[c]))
                   for c, t in want.items()}


def test_build_panel_rows(release, tmp_path):
    listing, lines, panel, lrows, xrows = release
    stored = {r[0] for r in panel.select("CALLYMD").distinct().collect()}
    pending = [q for q in source_members(lrows) if q not in stored]
    res = ej.build_panel(listing, lines, panel, str(tmp_path / "store"))
    want = build(lrows, xrows, pending)
    assert sorted(res.quarters) == sorted({k[0] for k in want})
    types = dict(zip(res.layout.columns, res.layout.types))
    got = {(r["CALLYMD"], r["CALLYMD"], r["CERT"]): r for r in res.written.collect()}
    assert set(got) == set(want)

    def typed(text, t):
        if text is None:
            return None
        if t == "bigint":
            return int(text.replace(",", ""))
        if t == "double":
            return float(text.replace(",", ""))
        return text
    for k, cols in want.items():
        for c, text in cols.items():
            assert got[k][c] == typed(text, types[c]), (k, c)


def _keyed(lrows, xrows):
    """(quarter, archive, member, member_order, part, header, line_no, CALLYMD, CERT)."""
    from brute_release import parse_date, parse_int
    dec = decoded(xrows)
    out = []
    for q, members in source_members(lrows).items():
        for order, a, m, part in members:
            header, rows, _ = dec[(a, m)]
            for n, f in rows:
                get = lambda c: f[header.index(c)] if c in header and header.index(c) < len(f) else None
                out.append((q, a, m, order, part, header, n, parse_date(get("CALLYMD")),
                            parse_int(get("CERT"))))
    return out


def test_date_and_key_checks(release):
    from collections import Counter
    listing, lines, _, lrows, xrows = release
    keyed = _keyed(lrows, xrows)
    dates = Counter((k[0], k[7]) for k in keyed)
    got = {(r["quarter_end"], r["CALLYMD"]): (r["n_rows"], r["matches_path"])
           for r in rc.report_dates_by_quarter(listing, lines).collect()}
    assert got == {k: (n, k[1] == k[0]) for k, n in dates.items()}
    bad_lines = sorted((k[1], k[2], k[6]) for k in keyed if k[7] != k[0])
    assert sorted((r["archive"], r["member"], r["line_no"])
                  for r in rc.check_date_matches_path(listing, lines).collect()) == bad_lines
    per_key = Counter((k[0], k[1], k[2], k[7], k[8]) for k in keyed)
    want = {k: n for k, n in per_key.items() if n > 1 or k[3] is None or k[4] is None}
    got = {(r["quarter_end"], r["archive"], r["member"], r["CALLYMD"], r["CERT"]): r["n"]
           for r in rc.check_archive_keys(listing, lines).collect()}
    assert got == want
    multi = {}
    for (q, d), _ in dates.items():
        multi.setdefault(q, set()).add(d)
    assert {r["quarter_end"]: r["n_dates"] for r in rc.check_single_date(listing, lines).collect()} == \
        {q: len(ds) for q, ds in multi.items() if len(ds) > 1}


def test_first_column_wins_and_alignment(release):
    listing, lines, _, lrows, xrows = release
    dec = decoded(xrows)
    want = {}
    for q, members in source_members(lrows).items():
        for order, a, m, _ in members:
            for c in dict.fromkeys(dec[(a, m)][0]):
                if c not in ("CALLYMD", "CERT"):
                    want.setdefault((q, c), []).append(m)
    got = {(r["quarter_end"], r["column"]): [r["member"]] + list(r["dropped"])
           for r in rc.first_column_wins(listing, lines).collect()}
    assert got == want
    keyed = _keyed(lrows, xrows)
    n_members = {q: len(ms) for q, ms in source_members(lrows).items()}
    holders = {}
    for k in keyed:
        if k[7] is not None and k[8] is not None:
            holders.setdefault((k[0], k[7], k[8]), set()).add((k[2], k[4]))
    got = {(r["quarter_end"], r["CALLYMD"], r["CERT"]): (r["in_fts"], r["in_all"])
           for r in rc.part_alignment(listing, lines).collect()}
    assert got == {key: (any(p == "fts" for _, p in hs), len(hs) == n_members[key[0]])
                   for key, hs in holders.items()}


def test_column_drift_and_repeated_names(release):
    from collections import Counter
    listing, lines, _, lrows, xrows = release
    dec, members = decoded(xrows), source_members(lrows)
    quarters, parts, repeated = {}, {}, {}
    for q, own in members.items():
        for _, a, m, part in own:
            for c, n in Counter(dec[a, m][0]).items():
                if n > 1:
                    repeated[q, m, c] = n
                if c not in (None, "CALLYMD", "CERT"):
                    quarters.setdefault(c, set()).add(q)
                    parts.setdefault(c, set()).add(part)
    want = {c: (min(qs), max(qs), len(qs), [q for q in sorted(members) if min(qs) < q < max(qs) and q not in qs],
                sorted(p for p in parts[c] if p)) for c, qs in quarters.items()}
    assert {r[0]: tuple(r)[1:] for r in rc.column_drift(listing, lines).collect()} == want
    assert {tuple(r)[:3]: r["n"] for r in rc.check_unique_columns(listing, lines).collect()} == repeated
