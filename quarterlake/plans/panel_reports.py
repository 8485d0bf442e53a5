"""Jobs over a stored panel: each takes a session and a data set folder.

The folder holds ``bank_panel.parquet``; every job reads it whole and returns
a lazy DataFrame. Jobs that must leave a table behind write it below the
session's checkpoint folder and return the table as written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarterlake.operators import concentration, coverage, income, ownership, summary
from quarterlake.session import work_dir
from quarterlake.sources.results import publish, result_folder
from quarterlake.sources.tables import read_panel


def industry_summary(spark: SparkSession, root: str) -> DataFrame:
    return summary.industry_summary(read_panel(spark, root))


def deposit_hhi(spark: SparkSession, root: str) -> DataFrame:
    return concentration.deposit_hhi(read_panel(spark, root))


def owner_market_share(spark: SparkSession, root: str) -> DataFrame:
    return concentration.owner_market_share(read_panel(spark, root))


def bank_deposit_shares(spark: SparkSession, root: str) -> DataFrame:
    return concentration.bank_deposit_shares(read_panel(spark, root))


def state_deposit_hhi(spark: SparkSession, root: str) -> DataFrame:
    return concentration.state_deposit_hhi(read_panel(spark, root))


def top_holders(spark: SparkSession, root: str) -> DataFrame:
    return ownership.top_holders(read_panel(spark, root))


def bank_quarter_transitions(spark: SparkSession, root: str) -> DataFrame:
    return ownership.bank_quarter_transitions(read_panel(spark, root))


def ownership_changes(spark: SparkSession, root: str, folder: str | None = None,
                      name: str = "ownership_changes") -> DataFrame:
    """Ownership changes in order, published as the view ``name``, whose
    earlier result they replace; the files go below ``folder``."""
    changes = ownership.ownership_changes(read_panel(spark, root))
    return (publish(changes, folder or result_folder(spark, name), name)
            .orderBy("CALLYMD", "CERT"))


def quarterly_income(spark: SparkSession, root: str) -> DataFrame:
    return income.quarterly_income(read_panel(spark, root))


def hhi_change_sources(spark: SparkSession, root: str) -> DataFrame:
    return concentration.hhi_change_sources(read_panel(spark, root))


def holder_bank_counts(spark: SparkSession, root: str) -> DataFrame:
    return ownership.holder_bank_counts(ownership.top_holders(read_panel(spark, root)))


def acquisitions_by_holder(spark: SparkSession, root: str) -> DataFrame:
    return ownership.acquisitions_by_holder(read_panel(spark, root))


def holder_tenure_spans(spark: SparkSession, root: str) -> DataFrame:
    return ownership.holder_tenure_spans(read_panel(spark, root))


def bank_gaps(spark: SparkSession, root: str) -> DataFrame:
    return coverage.bank_gaps(read_panel(spark, root))


def entries_and_exits(spark: SparkSession, root: str) -> DataFrame:
    return coverage.entries_and_exits(read_panel(spark, root))


def panel_coverage(spark: SparkSession, root: str) -> DataFrame:
    return coverage.panel_coverage(read_panel(spark, root))


def distinct_keys(spark: SparkSession, root: str) -> DataFrame:
    return coverage.distinct_keys(read_panel(spark, root))


def check_panel_keys(spark: SparkSession, root: str) -> DataFrame:
    return coverage.check_panel_keys(read_panel(spark, root))


def id_quality_by_quarter(spark: SparkSession, root: str) -> DataFrame:
    return coverage.id_quality_by_quarter(read_panel(spark, root))


def approx_bank_count(spark: SparkSession, root: str) -> DataFrame:
    return coverage.approx_bank_count(read_panel(spark, root))


def approx_holder_count(spark: SparkSession, root: str) -> DataFrame:
    return coverage.approx_holder_count(read_panel(spark, root))


# Reference SQL (DuckDB, tables as views named after them). Each states what
# the job of the same name returns, in its plain form: the concentration
# queries sum percentage shares, and next-quarter pairs come from a self-join,
# so comparing them with the jobs also checks the rewrites the jobs use.

_TOP = """
  SELECT DISTINCT CALLYMD, CERT,
         NULLIF(RSSDID, 0) AS RSSDID, NULLIF(RSSDHCD, 0) AS RSSDHCD,
         NULLIF(RSSDHCR, 0) AS RSSDHCR,
         CAST(COALESCE(NULLIF(RSSDHCR, 0), NULLIF(RSSDHCD, 0), NULLIF(RSSDID, 0))
              AS BIGINT) AS top_RSSD
  FROM bank_panel"""

_NEXT = "last_day(CAST(a.CALLYMD + INTERVAL 3 MONTH AS DATE))"

INDUSTRY_SUMMARY_SQL = """
SELECT CALLYMD,
       CAST(COALESCE(SUM(ASSET), 0) AS BIGINT) AS ASSET_SUM,
       CAST(COALESCE(SUM(DEPDOM), 0) AS BIGINT) AS DEPDOM_SUM,
       CAST(COALESCE(SUM(EQ), 0) AS BIGINT) AS EQ_SUM,
       CAST(COUNT(DISTINCT CERT) + MAX(CASE WHEN CERT IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS COUNT,
       CAST(COUNT(DISTINCT COALESCE(RSSDHCR, RSSDID))
            + MAX(CASE WHEN COALESCE(RSSDHCR, RSSDID) IS NULL THEN 1 ELSE 0 END) AS BIGINT)
         AS BHC_COUNT,
       CASE WHEN COALESCE(SUM(EQ), 0) <> 0
            THEN CAST(COALESCE(SUM(ASSET), 0) AS DOUBLE) / CAST(SUM(EQ) AS DOUBLE) END AS LEVERAGE,
       CAST(COUNT(DISTINCT CERT) + MAX(CASE WHEN CERT IS NULL THEN 1 ELSE 0 END) AS DOUBLE)
         / CAST(COUNT(DISTINCT COALESCE(RSSDHCR, RSSDID))
                + MAX(CASE WHEN COALESCE(RSSDHCR, RSSDID) IS NULL THEN 1 ELSE 0 END) AS DOUBLE)
         AS BK_TO_BHC
FROM bank_panel GROUP BY CALLYMD ORDER BY CALLYMD
"""

_SHARES = """
  WITH p AS (SELECT * FROM bank_panel WHERE CALLYMD > DATE '2011-07-21'),
  t AS (SELECT CALLYMD, SUM(DEPDOM) AS tot FROM p GROUP BY CALLYMD),
  s AS (SELECT p.CALLYMD, COALESCE(RSSDHCR, RSSDID) AS BHC_ID, t.tot,
               CASE WHEN t.tot <> 0 THEN 100.0::DOUBLE * DEPDOM / t.tot END AS sh
        FROM p JOIN t ON p.CALLYMD = t.CALLYMD),
  o AS (SELECT CALLYMD, BHC_ID, ANY_VALUE(tot) AS tot, SUM(sh) AS MKT_SH
        FROM s GROUP BY CALLYMD, BHC_ID)"""

DEPOSIT_HHI_SQL = _SHARES + """
SELECT CALLYMD,
       CASE WHEN ANY_VALUE(tot) IS NOT NULL AND ANY_VALUE(tot) <> 0
            THEN SUM(COALESCE(MKT_SH, 0) * COALESCE(MKT_SH, 0)) END AS HHI
FROM o GROUP BY CALLYMD ORDER BY CALLYMD
"""

OWNER_MARKET_SHARE_SQL = _SHARES + """
SELECT CALLYMD, CAST(BHC_ID AS BIGINT) AS BHC_ID,
       CASE WHEN tot IS NOT NULL AND tot <> 0 THEN COALESCE(MKT_SH, 0) END AS MKT_SH
FROM o
"""

BANK_DEPOSIT_SHARES_SQL = """
WITH d AS (SELECT DISTINCT * FROM bank_panel),
t AS (SELECT CALLYMD, CAST(SUM(DEPDOM) AS BIGINT) AS DEPDOM_t FROM d GROUP BY CALLYMD)
SELECT d.CALLYMD, d.CERT, d.DEPDOM, t.DEPDOM_t,
       CASE WHEN d.DEPDOM IS NOT NULL AND t.DEPDOM_t <> 0
            THEN 100.0::DOUBLE * d.DEPDOM / t.DEPDOM_t END AS MKT_SH,
       COALESCE(d.RSSDHCR, d.RSSDID) AS BHC_ID
FROM d JOIN t ON d.CALLYMD = t.CALLYMD
"""

TOP_HOLDERS_SQL = _TOP

HOLDER_BANK_COUNTS_SQL = f"""
SELECT CALLYMD, top_RSSD, COUNT(*) AS n_banks FROM ({_TOP}) h
WHERE top_RSSD IS NOT NULL GROUP BY CALLYMD, top_RSSD
"""

_PAIRS = f"""
  WITH h AS ({_TOP}),
  q AS (SELECT DISTINCT CALLYMD FROM bank_panel),
  cnt AS (SELECT CALLYMD, top_RSSD, COUNT(*) AS n FROM h
          WHERE top_RSSD IS NOT NULL GROUP BY CALLYMD, top_RSSD),
  j AS (SELECT a.CALLYMD, a.CERT, a.RSSDID, a.RSSDHCD, a.RSSDHCR, a.top_RSSD,
               b.RSSDID AS RSSDID_next, b.RSSDHCD AS RSSDHCD_next,
               b.RSSDHCR AS RSSDHCR_next, b.top_RSSD AS top_RSSD_next,
               {_NEXT} AS CALLYMD_next, b.CERT IS NOT NULL AS has_next
        FROM h a LEFT JOIN h b ON b.CERT = a.CERT AND b.CALLYMD = {_NEXT}),
  k AS (SELECT j.*, cnt.n AS top_RSSD_next_bankcnt,
               CASE WHEN j.has_next THEN TRUE WHEN q.CALLYMD IS NOT NULL THEN FALSE END
                 AS exists_next,
               NOT COALESCE(j.top_RSSD = j.top_RSSD_next, FALSE) AS changed
        FROM j LEFT JOIN cnt ON cnt.CALLYMD = j.CALLYMD_next AND cnt.top_RSSD = j.top_RSSD_next
               LEFT JOIN q ON q.CALLYMD = j.CALLYMD_next
        WHERE j.CALLYMD < (SELECT MAX(CALLYMD) FROM bank_panel))"""

OWNERSHIP_CHANGES_SQL = _PAIRS + """
SELECT CALLYMD, CERT, RSSDID, RSSDHCD, RSSDHCR, top_RSSD, RSSDID_next, RSSDHCD_next,
       RSSDHCR_next, top_RSSD_next, CALLYMD_next, top_RSSD_next_bankcnt, exists_next
FROM k WHERE changed ORDER BY CALLYMD, CERT
"""

BANK_QUARTER_TRANSITIONS_SQL = _PAIRS + """
SELECT CALLYMD, CERT, top_RSSD, CALLYMD_next, top_RSSD_next, exists_next, changed FROM k
"""

ACQUISITIONS_BY_HOLDER_SQL = f"""
WITH h AS ({_TOP}),
cnt AS (SELECT CALLYMD, top_RSSD, COUNT(*) AS n FROM h
        WHERE top_RSSD IS NOT NULL GROUP BY CALLYMD, top_RSSD),
m AS (SELECT b.CALLYMD AS CALLYMD_next, b.top_RSSD AS top_RSSD_next
      FROM h a JOIN h b ON b.CERT = a.CERT AND b.CALLYMD = {_NEXT}
      WHERE b.top_RSSD IS NOT NULL AND (a.top_RSSD IS NULL OR a.top_RSSD <> b.top_RSSD))
SELECT m.CALLYMD_next, m.top_RSSD_next, COUNT(*) AS n_banks_in,
       ANY_VALUE(cnt.n) AS holder_bankcnt
FROM m LEFT JOIN cnt ON cnt.CALLYMD = m.CALLYMD_next AND cnt.top_RSSD = m.top_RSSD_next
GROUP BY m.CALLYMD_next, m.top_RSSD_next
"""

ID_QUALITY_BY_QUARTER_SQL = """
SELECT CALLYMD, COUNT(*) AS n_rows,
       COUNT(*) FILTER (WHERE RSSDID = 0) AS rssdid_zero,
       COUNT(*) FILTER (WHERE RSSDID IS NULL) AS rssdid_null,
       COUNT(*) FILTER (WHERE RSSDHCD = 0) AS rssdhcd_zero,
       COUNT(*) FILTER (WHERE RSSDHCD IS NULL) AS rssdhcd_null,
       COUNT(*) FILTER (WHERE RSSDHCR = 0) AS rssdhcr_zero,
       COUNT(*) FILTER (WHERE RSSDHCR IS NULL) AS rssdhcr_null,
       COUNT(*) FILTER (WHERE COALESCE(RSSDHCD, 0) <> 0 AND COALESCE(RSSDHCR, 0) = 0)
         AS direct_only,
       COUNT(*) FILTER (WHERE COALESCE(RSSDID, 0) = 0 AND COALESCE(RSSDHCD, 0) = 0
                          AND COALESCE(RSSDHCR, 0) = 0) AS no_owner
FROM bank_panel GROUP BY CALLYMD
"""

DISTINCT_KEYS_SQL = """
SELECT (SELECT COUNT(*) FROM bank_panel) AS n_rows,
       (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM bank_panel)) AS n_distinct_rows,
       (SELECT COUNT(*) FROM (SELECT DISTINCT CALLYMD, CERT FROM bank_panel
                              WHERE CALLYMD IS NOT NULL AND CERT IS NOT NULL)) AS n_keys,
       (SELECT COUNT(DISTINCT CALLYMD) FROM bank_panel) AS n_quarters,
       (SELECT COUNT(DISTINCT CERT) FROM bank_panel) AS n_banks,
       (SELECT MIN(CALLYMD) FROM bank_panel) AS first_quarter,
       (SELECT MAX(CALLYMD) FROM bank_panel) AS last_quarter
"""

CHECK_PANEL_KEYS_SQL = """
WITH g AS (SELECT CALLYMD, CERT, COUNT(*) AS n FROM bank_panel GROUP BY CALLYMD, CERT),
d AS (SELECT CALLYMD, CERT, COUNT(*) AS v FROM (SELECT DISTINCT * FROM bank_panel)
      GROUP BY CALLYMD, CERT)
SELECT g.CALLYMD, g.CERT, g.n, d.v = 1 AS identical
FROM g JOIN d ON g.CALLYMD IS NOT DISTINCT FROM d.CALLYMD AND g.CERT IS NOT DISTINCT FROM d.CERT
WHERE g.n > 1 OR g.CALLYMD IS NULL OR g.CERT IS NULL
"""

ENTRIES_AND_EXITS_SQL = """
WITH bq AS (SELECT DISTINCT CALLYMD, CERT FROM bank_panel),
q AS (SELECT DISTINCT CALLYMD FROM bank_panel),
x AS (SELECT b.CALLYMD, b.CERT,
             last_day(CAST(b.CALLYMD - INTERVAL 3 MONTH AS DATE)) AS pq,
             last_day(CAST(b.CALLYMD + INTERVAL 3 MONTH AS DATE)) AS nq FROM bq b)
SELECT x.CALLYMD, COUNT(*) AS n_banks,
       CASE WHEN ANY_VALUE(qp.CALLYMD) IS NOT NULL
            THEN COUNT(*) FILTER (WHERE p.CERT IS NULL) END AS entered,
       CASE WHEN ANY_VALUE(qn.CALLYMD) IS NOT NULL
            THEN COUNT(*) FILTER (WHERE n.CERT IS NULL) END AS exited
FROM x
LEFT JOIN bq p ON p.CERT = x.CERT AND p.CALLYMD = x.pq
LEFT JOIN bq n ON n.CERT = x.CERT AND n.CALLYMD = x.nq
LEFT JOIN q qp ON qp.CALLYMD = x.pq
LEFT JOIN q qn ON qn.CALLYMD = x.nq
GROUP BY x.CALLYMD
"""

BANK_GAPS_SQL = """
WITH bq AS (SELECT DISTINCT CALLYMD, CERT FROM bank_panel),
q AS (SELECT DISTINCT CALLYMD FROM bank_panel),
s AS (SELECT CERT, CALLYMD AS last_before,
             LEAD(CALLYMD) OVER (PARTITION BY CERT ORDER BY CALLYMD) AS first_after FROM bq),
g AS (SELECT s.CERT, s.last_before, s.first_after,
             (SELECT COUNT(*) FROM q WHERE q.CALLYMD > s.last_before
                                      AND q.CALLYMD < s.first_after) AS n_missing
      FROM s WHERE s.first_after IS NOT NULL)
SELECT CERT, last_before, first_after, CAST(n_missing AS BIGINT) AS n_missing
FROM g WHERE n_missing > 0
"""

HOLDER_TENURE_SPANS_SQL = f"""
WITH h AS ({_TOP}),
l AS (SELECT CERT, CALLYMD, top_RSSD,
             LAG(CALLYMD) OVER (PARTITION BY CERT ORDER BY CALLYMD) AS pq,
             LAG(top_RSSD) OVER (PARTITION BY CERT ORDER BY CALLYMD) AS pt FROM h),
s AS (SELECT *, CASE WHEN pq = last_day(CAST(CALLYMD - INTERVAL 3 MONTH AS DATE))
                      AND pt IS NOT DISTINCT FROM top_RSSD THEN 0 ELSE 1 END AS st FROM l),
r AS (SELECT *, SUM(st) OVER (PARTITION BY CERT ORDER BY CALLYMD
                              ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS run FROM s)
SELECT CERT, MIN(CALLYMD) AS first_quarter, MAX(CALLYMD) AS last_quarter,
       ANY_VALUE(top_RSSD) AS top_RSSD, COUNT(*) AS n_quarters
FROM r GROUP BY CERT, run
"""

PANEL_COVERAGE_SQL = """
WITH b AS (SELECT MIN(CALLYMD) AS lo, MAX(CALLYMD) AS hi FROM bank_panel),
cal AS (SELECT DISTINCT last_day(CAST(g.d AS DATE)) AS quarter_end
        FROM b, generate_series(CAST(date_trunc('quarter', b.lo) AS TIMESTAMP)
                                + INTERVAL 2 MONTH,
                                CAST(b.hi AS TIMESTAMP), INTERVAL 3 MONTH) AS g(d)),
c AS (SELECT CALLYMD, COUNT(*) AS n_rows, COUNT(DISTINCT CERT) AS n_banks
      FROM bank_panel GROUP BY CALLYMD)
SELECT cal.quarter_end, c.CALLYMD IS NOT NULL AS present,
       CAST(COALESCE(c.n_rows, 0) AS BIGINT) AS n_rows,
       CAST(COALESCE(c.n_banks, 0) AS BIGINT) AS n_banks,
       cal.quarter_end = (SELECT hi FROM b) AS is_latest
FROM cal LEFT JOIN c ON c.CALLYMD = cal.quarter_end, b
WHERE cal.quarter_end BETWEEN b.lo AND b.hi
"""

STATE_DEPOSIT_HHI_SQL = """
WITH p AS (SELECT * FROM bank_panel WHERE CALLYMD > DATE '2011-07-21'),
t AS (SELECT CALLYMD, STALP, SUM(DEPDOM) AS tot, COUNT(DISTINCT CERT) AS n_banks
      FROM p GROUP BY CALLYMD, STALP),
s AS (SELECT p.CALLYMD, p.STALP, COALESCE(RSSDHCR, RSSDID) AS BHC_ID, t.tot,
             CASE WHEN t.tot <> 0 THEN 100.0::DOUBLE * DEPDOM / t.tot END AS sh
      FROM p JOIN t ON p.CALLYMD = t.CALLYMD AND p.STALP IS NOT DISTINCT FROM t.STALP),
o AS (SELECT CALLYMD, STALP, BHC_ID, ANY_VALUE(tot) AS tot, SUM(sh) AS MKT_SH
      FROM s GROUP BY CALLYMD, STALP, BHC_ID)
SELECT o.CALLYMD, o.STALP, t.n_banks,
       CASE WHEN ANY_VALUE(o.tot) IS NOT NULL AND ANY_VALUE(o.tot) <> 0
            THEN SUM(COALESCE(MKT_SH, 0) * COALESCE(MKT_SH, 0)) END AS HHI
FROM o JOIN t ON o.CALLYMD = t.CALLYMD AND o.STALP IS NOT DISTINCT FROM t.STALP
GROUP BY o.CALLYMD, o.STALP, t.n_banks
"""


QUARTERLY_INCOME_SQL = """
WITH p AS (SELECT DISTINCT CALLYMD, CERT, NETINC, INTINC FROM bank_panel),
q AS (SELECT a.CALLYMD, a.CERT,
             CASE WHEN quarter(a.CALLYMD) = 1 THEN a.NETINC ELSE a.NETINC - b.NETINC END AS n,
             CASE WHEN quarter(a.CALLYMD) = 1 THEN a.INTINC ELSE a.INTINC - b.INTINC END AS i
      FROM p a LEFT JOIN p b
        ON b.CERT = a.CERT AND b.CALLYMD = last_day(a.CALLYMD - INTERVAL 3 MONTH))
SELECT t.CALLYMD, t.CERT, t.n AS NETINC_Q, t.i AS INTINC_Q,
       CASE WHEN count(s.n) = 4 THEN CAST(sum(s.n) AS BIGINT) END AS NETINC_4Q,
       CASE WHEN count(s.i) = 4 THEN CAST(sum(s.i) AS BIGINT) END AS INTINC_4Q
FROM q t JOIN q s ON s.CERT = t.CERT AND s.CALLYMD <= t.CALLYMD
                 AND s.CALLYMD > last_day(t.CALLYMD - INTERVAL 12 MONTH)
GROUP BY t.CALLYMD, t.CERT, t.n, t.i
"""

HHI_CHANGE_SOURCES_SQL = """
WITH p AS (SELECT DISTINCT CALLYMD, CERT, coalesce(RSSDHCR, RSSDID) AS o, DEPDOM
           FROM bank_panel WHERE CALLYMD > DATE '2011-07-21'),
m AS (SELECT a.CALLYMD, a.DEPDOM, CASE WHEN b.CERT IS NULL THEN a.o ELSE b.o END AS o
      FROM p a LEFT JOIN p b
        ON b.CERT = a.CERT AND b.CALLYMD = last_day(a.CALLYMD + INTERVAL 3 MONTH)),
own AS (SELECT CALLYMD, 10000.0 * sum(x * x) / nullif(sum(x) * sum(x), 0) AS h
        FROM (SELECT CALLYMD, o, CAST(sum(DEPDOM) AS DOUBLE) AS x FROM p GROUP BY ALL) GROUP BY ALL),
moved AS (SELECT CALLYMD, 10000.0 * sum(x * x) / nullif(sum(x) * sum(x), 0) AS h
          FROM (SELECT CALLYMD, o, CAST(sum(DEPDOM) AS DOUBLE) AS x FROM m GROUP BY ALL) GROUP BY ALL)
SELECT own.CALLYMD, own.h AS HHI, moved.h AS HHI_MOVED, nxt.h AS HHI_NEXT
FROM own JOIN moved USING (CALLYMD)
     JOIN own nxt ON nxt.CALLYMD = last_day(own.CALLYMD + INTERVAL 3 MONTH)
"""
