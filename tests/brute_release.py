"""Plain-Python reading of release tables, used to check the Spark jobs.

Everything runs on the driver with the standard ``csv`` module, so it is only
meant for the small test tables.
"""

from __future__ import annotations

import csv
import datetime as dt
import re
from collections import defaultdict

PART = re.compile(r"([A-Za-z]+)[0-9]+\.[Cc][Ss][Vv]$")
BIGINT = re.compile(r"^[+-]?[0-9]+$")
DECIMAL = re.compile(r"^[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)$")


def quarter_of_dir(d):
    m = re.fullmatch(r"ris([0-9]{2})([0-9]{2})", d or "")
    if not m or not 1 <= int(m.group(2)) <= 12:
        return None
    yy, mm = int(m.group(1)), int(m.group(2))
    y = 1900 + yy if yy >= 69 else 2000 + yy
    qm = (mm - 1) // 3 * 3 + 3
    nxt = dt.date(y + (qm == 12), qm % 12 + 1, 1)
    return nxt - dt.timedelta(days=1)


def parse_date(s):
    if s is None:
        return None
    s = s.strip()
    for pat, fmt in ((r"[0-9]{8}", "%Y%m%d"), (r"[0-9]{4}-[0-9]{2}-[0-9]{2}", "%Y-%m-%d"),
                     (r"[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}", "%m/%d/%Y")):
        if re.fullmatch(pat, s):
            try:
                return dt.datetime.strptime(s, fmt).date()
            except ValueError:
                return None
    return None


def parse_int(s):
    if s is None:
        return None
    t = s.replace(",", "")
    return int(t) if BIGINT.match(t) else None


def split(text):
    row = next(csv.reader([text]))
    return [f if f != "" else None for f in row]


def source_members(listing):
    """{quarter_end: [(member_order, archive, member, part)]} from the first archive."""
    cands = defaultdict(list)
    for r in listing:
        a, m = r["archive"], r["member"].strip()
        if not (a.startswith("ris") and a.endswith(".zip")) or "/" not in m:
            continue
        d, name = m.split("/", 1)
        if not name or "csv" not in name.lower() or "merg" in r["member"].lower():
            continue
        q = quarter_of_dir(d)
        if q is None:
            continue
        pm = PART.search(name)
        cands[q].append((r["member_order"], a, r["member"], pm.group(1).lower() if pm else None))
    return {q: sorted(x for x in v if x[1] == min(y[1] for y in v)) for q, v in cands.items()}


def decoded(lines):
    """{(archive, member): (header, [(line_no, fields)])}, encoding settled per member."""
    raw = defaultdict(list)
    for r in lines:
        raw[(r["archive"], r["member"])].append((r["line_no"], bytes(r["line"])))
    out = {}
    for k, rows in raw.items():
        rows.sort()
        try:
            for _, b in rows:
                b.decode("utf-8")
            enc = "utf-8"
        except UnicodeDecodeError:
            enc = "latin-1"
        text = [(n, b.decode(enc)) for n, b in rows]
        text = [(n, t[:-1] if t.endswith("\r") else t) for n, t in text]
        header = [(h or "").strip().upper() or None for h in split(text[0][1])]
        out[k] = (header, [(n, split(t)) for n, t in text[1:]], enc)
    return out


def column_types(values):
    types = {}
    for c, vs in values.items():
        nn = [v for v in vs if v is not None]
        if c == "CALLYMD":
            types[c] = "date"
        elif all(BIGINT.match(v.replace(",", "")) for v in nn):
            types[c] = "bigint"
        elif all(DECIMAL.match(v.replace(",", "")) for v in nn):
            types[c] = "double"
        else:
            types[c] = "string"
    return types


def build(listing, lines, quarters):
    """Rows the export writes for ``quarters`` (passing checks only)."""
    src = source_members(listing)
    dec = decoded(lines)
    out = {}
    for q in quarters:
        members = src.get(q, [])
        winners, keyed, ok, dates = {}, defaultdict(dict), True, set()
        for _, a, m, _ in members:
            header, rows, _ = dec[(a, m)]
            for c in header:
                if c not in ("CALLYMD", "CERT") and c not in winners:
                    winners[c] = (a, m)
            seen = defaultdict(int)
            for _, f in rows:
                get = lambda name: f[header.index(name)] if name in header and header.index(name) < len(f) else None
                key = (parse_date(get("CALLYMD")), parse_int(get("CERT")))
                seen[key] += 1
                dates.add(key[0])
                keyed[key][(a, m)] = {c: get(c) for c in header}
            ok &= all(n == 1 and None not in k for k, n in seen.items())
        ok &= len(dates) == 1 and dates == {q}
        if ok:
            for key, by_member in keyed.items():
                out[(q,) + key] = {c: by_member.get(w, {}).get(c) for c, w in winners.items()}
    return out
