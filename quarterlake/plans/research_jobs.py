"""Research on the stored panel and the takeovers between banks.

Each job takes a session and a folder with ``bank_panel.parquet`` and
``mergers.parquet`` and returns a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quarterlake.operators import bank_sketches, merger_screen as screen, peers, regression, takeovers
from quarterlake.session import cut_lineage, work_dir
from quarterlake.sources.tables import MERGERS, read_panel, read_table


def bank_successors(spark: SparkSession, root: str) -> DataFrame:
    """The last bank that each closed bank's business went to."""
    return takeovers.bank_successors(read_table(spark, root, MERGERS))


def pro_forma_history(spark: SparkSession, root: str, endless: str | None = None) -> DataFrame:
    """The panel restated as if each surviving bank had always had the banks it took over.

    Banks whose takeovers never end are written to the folder ``endless``."""
    found = cut_lineage(takeovers.bank_successors(read_table(spark, root, MERGERS)), "successors")
    found.where("ENDLESS").select("CERT").write.parquet(endless or work_dir(spark, "endless_takeovers"))
    return takeovers.pro_forma_history(read_panel(spark, root), found)


def merger_screen(spark: SparkSession, root: str) -> DataFrame:
    """The ten mergers that would concentrate each state's deposits most, by quarter."""
    return screen.merger_screen(read_panel(spark, root))


def common_banks(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """How many banks any two quarters have in common, from one stored summary each."""
    store = store or work_dir(spark, "quarter_sketches")
    return bank_sketches.common_banks(bank_sketches.add_quarter_sketches(read_panel(spark, root), store))


def peer_ranks(spark: SparkSession, root: str) -> DataFrame:
    """How profitable each bank is among banks of similar size in the same quarter."""
    return peers.peer_ranks(read_panel(spark, root))


def profitability_regression(spark: SparkSession, root: str) -> DataFrame:
    """How size and capital go with the return on assets, within banks and quarters."""
    return regression.profitability_regression(read_panel(spark, root))


BANK_SUCCESSORS_SQL = """
WITH RECURSIVE walk(CERT, goal, steps, seen) AS (
  SELECT CERT, ACQCERT, CAST(1 AS BIGINT), [CERT] FROM mergers WHERE ACQCERT IS NOT NULL
  UNION ALL
  SELECT w.CERT, m.ACQCERT, w.steps + 1, list_append(w.seen, w.goal) FROM walk w JOIN mergers m ON m.CERT = w.goal
  WHERE m.ACQCERT IS NOT NULL AND NOT list_contains(w.seen, w.goal)),
ends AS (SELECT w.CERT, w.goal, w.steps FROM walk w LEFT JOIN mergers m ON m.CERT = w.goal WHERE m.ACQCERT IS NULL)
SELECT m.CERT, e.goal AS SUCCESSOR,
       CASE WHEN m.ACQCERT IS NULL THEN 0 ELSE e.steps END AS STEPS,
       m.ACQCERT IS NOT NULL AND e.goal IS NULL AS ENDLESS
FROM (SELECT DISTINCT * FROM mergers) m LEFT JOIN ends e USING (CERT)
"""

PRO_FORMA_HISTORY_SQL = f"""
WITH s AS ({BANK_SUCCESSORS_SQL}),
p AS (SELECT DISTINCT CALLYMD, CERT, ASSET, DEPDOM, EQ, NETINC FROM bank_panel)
SELECT p.CALLYMD, coalesce(s.SUCCESSOR, p.CERT) AS SUCCESSOR, count(*) AS N_BANKS,
       CAST(sum(ASSET) AS BIGINT) AS ASSET, CAST(sum(DEPDOM) AS BIGINT) AS DEPDOM,
       CAST(sum(EQ) AS BIGINT) AS EQ, CAST(sum(NETINC) AS BIGINT) AS NETINC
FROM p LEFT JOIN s USING (CERT) GROUP BY 1, 2
"""

MERGER_SCREEN_SQL = """
WITH p AS (SELECT DISTINCT CALLYMD, STALP, CERT, DEPDOM,
             coalesce(nullif(RSSDHCR, 0), nullif(RSSDHCD, 0), nullif(RSSDID, 0)) AS o FROM bank_panel),
own AS (SELECT CALLYMD, STALP, o, CAST(sum(DEPDOM) AS HUGEINT) AS d FROM p
        WHERE STALP IS NOT NULL AND DEPDOM > 0 AND o IS NOT NULL GROUP BY ALL),
t AS (SELECT CALLYMD, STALP, CAST(sum(d) AS DOUBLE) AS t, sum(CAST(d AS DOUBLE) * d) AS q FROM own GROUP BY ALL),
pairs AS (SELECT a.CALLYMD, a.STALP, a.o AS OWNER_A, b.o AS OWNER_B, a.d AS x, b.d AS y,
            row_number() OVER (PARTITION BY a.CALLYMD, a.STALP ORDER BY a.d * b.d DESC, a.o, b.o) AS PAIR_RANK
          FROM own a JOIN own b ON a.CALLYMD = b.CALLYMD AND a.STALP = b.STALP AND a.o < b.o)
SELECT CALLYMD, STALP, PAIR_RANK, OWNER_A, OWNER_B, 10000 * q / t / t AS HHI, 2 * (100 * x / t) * (100 * y / t) AS RISE
FROM pairs JOIN t USING (CALLYMD, STALP) WHERE PAIR_RANK <= 10
"""

# Exact numbers; the job's are the same while a quarter has no more banks than its summary holds.
COMMON_BANKS_SQL = """
WITH p AS (SELECT DISTINCT CALLYMD, CERT FROM bank_panel), q AS (SELECT DISTINCT CALLYMD FROM p),
n AS (SELECT a.CALLYMD AS x, b.CALLYMD AS y, count(*) AS n FROM p a JOIN p b ON a.CERT = b.CERT AND a.CALLYMD < b.CALLYMD GROUP BY ALL)
SELECT a.CALLYMD AS QUARTER_A, b.CALLYMD AS QUARTER_B, CAST(coalesce(n, 0) AS DOUBLE) AS COMMON
FROM q a JOIN q b ON a.CALLYMD < b.CALLYMD LEFT JOIN n ON x = a.CALLYMD AND y = b.CALLYMD
"""

PEER_RANKS_SQL = """
WITH p AS (SELECT DISTINCT CALLYMD, CERT, ASSET, ROA, ROE, NIMY FROM bank_panel WHERE ASSET > 0)
SELECT a.CALLYMD, a.CERT, count(b.CERT) AS N_PEERS,
       100 * avg(CASE WHEN b.ROA < a.ROA THEN 1.0 WHEN b.ROA = a.ROA THEN 0.5 WHEN b.ROA > a.ROA THEN 0 END) AS ROA_RANK,
       100 * avg(CASE WHEN b.ROE < a.ROE THEN 1.0 WHEN b.ROE = a.ROE THEN 0.5 WHEN b.ROE > a.ROE THEN 0 END) AS ROE_RANK,
       100 * avg(CASE WHEN b.NIMY < a.NIMY THEN 1.0 WHEN b.NIMY = a.NIMY THEN 0.5 WHEN b.NIMY > a.NIMY THEN 0 END) AS NIMY_RANK
FROM p a LEFT JOIN p b ON a.CALLYMD = b.CALLYMD AND a.CERT != b.CERT AND 2 * b.ASSET >= a.ASSET AND b.ASSET <= 2 * a.ASSET
GROUP BY 1, 2
"""
