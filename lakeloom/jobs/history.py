"""Queries over the commit logs of versioned tables (snapshot_log and snapshot_refs)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lakeloom.functions.calendar import utc_instant
from lakeloom.operators import snapshots as SN
from lakeloom.session import session_time_zone
from lakeloom.sources.tables import read_table


def _log(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "snapshot_log")


def _refs(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "snapshot_refs")


def list_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every logged snapshot with its commit time, operation and record counts."""
    return SN.list_snapshots(_log(spark, data_dir))


LIST_SNAPSHOTS_SQL = """
SELECT table_name, snapshot_id, parent_id, committed_at, operation,
       TRY_CAST(summary['added-records'] AS BIGINT) AS added_records,
       TRY_CAST(summary['deleted-records'] AS BIGINT) AS deleted_records,
       TRY_CAST(summary['total-records'] AS BIGINT) AS total_records
FROM snapshot_log ORDER BY table_name, committed_at
"""

# Current ref per table and the recursive walk from it, shared by two reference queries.
_CURRENT_ANCESTORS_SQL = """
cur AS (
    SELECT table_name, arg_max(snapshot_id, (made_current_at, snapshot_id)) AS snapshot_id,
           max(made_current_at) AS made_current_at
    FROM snapshot_refs GROUP BY table_name
),
walk AS (
    WITH RECURSIVE w(table_name, anc) AS (
        SELECT table_name, snapshot_id FROM cur
        UNION
        SELECT w.table_name, l.parent_id FROM w JOIN snapshot_log l ON l.snapshot_id = w.anc WHERE l.parent_id IS NOT NULL
    )
    SELECT * FROM w
)"""


def table_history_ancestry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each time a snapshot became current, and whether it is an ancestor of the current snapshot."""
    return SN.history_ancestry(_log(spark, data_dir), _refs(spark, data_dir))


TABLE_HISTORY_ANCESTRY_SQL = f"""
WITH {_CURRENT_ANCESTORS_SQL},
r AS (SELECT DISTINCT table_name, snapshot_id, made_current_at FROM snapshot_refs)
SELECT r.table_name, r.snapshot_id, r.made_current_at, l.parent_id,
       EXISTS (SELECT 1 FROM walk w WHERE w.table_name = r.table_name AND w.anc = r.snapshot_id) AS is_current_ancestor
FROM r LEFT JOIN snapshot_log l ON l.snapshot_id = r.snapshot_id
"""


def current_state_per_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per table: current snapshot, its record count and the length of its ancestry chain in the log."""
    return SN.current_state(_log(spark, data_dir), _refs(spark, data_dir))


CURRENT_STATE_PER_TABLE_SQL = f"""
WITH {_CURRENT_ANCESTORS_SQL}
SELECT c.table_name, c.snapshot_id AS current_snapshot_id, c.made_current_at, l.operation,
       TRY_CAST(l.summary['total-records'] AS BIGINT) AS total_records,
       (SELECT COUNT(*) FROM walk w JOIN snapshot_log l2 ON l2.snapshot_id = w.anc WHERE w.table_name = c.table_name) AS chain_length
FROM cur c LEFT JOIN snapshot_log l ON l.snapshot_id = c.snapshot_id
"""


def snapshot_as_of_time(spark: SparkSession, data_dir: str, as_of: str = "2023-01-01 00:00:00") -> DataFrame:
    """Per table, the snapshot current at ``as_of`` (UTC), as time travel resolves it."""
    return SN.snapshot_as_of(_log(spark, data_dir), _refs(spark, data_dir), utc_instant(as_of))


SNAPSHOT_AS_OF_TIME_SQL = """
WITH c AS (
    SELECT table_name, arg_max(snapshot_id, (made_current_at, snapshot_id)) AS snapshot_id, max(made_current_at) AS made_current_at
    FROM snapshot_refs WHERE made_current_at <= TIMESTAMPTZ '2023-01-01 00:00:00+00' GROUP BY table_name
)
SELECT c.table_name, c.snapshot_id, c.made_current_at, TRY_CAST(l.summary['total-records'] AS BIGINT) AS total_records
FROM c LEFT JOIN snapshot_log l ON l.snapshot_id = c.snapshot_id
"""


def rollback_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Times a table was pointed back at a snapshot committed earlier, with the snapshot it replaced."""
    return SN.rollback_events(_log(spark, data_dir), _refs(spark, data_dir), session_time_zone(spark))


ROLLBACK_EVENTS_SQL = """
WITH r AS (SELECT DISTINCT table_name, snapshot_id, made_current_at FROM snapshot_refs),
t AS (SELECT table_name, made_current_at, max(snapshot_id) AS snapshot_id FROM r GROUP BY 1, 2),
p AS (SELECT table_name, made_current_at, LAG(snapshot_id) OVER (PARTITION BY table_name ORDER BY made_current_at) AS replaced FROM t)
SELECT r.table_name, r.snapshot_id, l.committed_at, r.made_current_at, p.replaced AS replaced_snapshot_id
FROM r JOIN snapshot_log l ON l.snapshot_id = r.snapshot_id
JOIN p ON p.table_name = r.table_name AND p.made_current_at = r.made_current_at
WHERE l.committed_at < r.made_current_at
"""


def dangling_parents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Snapshots whose parent is no longer in the log."""
    return SN.dangling_parents(_log(spark, data_dir))


DANGLING_PARENTS_SQL = """
SELECT table_name, snapshot_id, parent_id, committed_at FROM snapshot_log
WHERE parent_id IS NOT NULL AND parent_id NOT IN (SELECT snapshot_id FROM snapshot_log)
"""


def summary_consistency_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Snapshots whose total disagrees with parent total + added - deleted, or cannot be checked."""
    return SN.summary_consistency(_log(spark, data_dir))


SUMMARY_CONSISTENCY_CHECK_SQL = """
WITH j AS (
    SELECT c.table_name, c.snapshot_id, TRY_CAST(p.summary['total-records'] AS BIGINT) AS parent_total,
           COALESCE(TRY_CAST(c.summary['added-records'] AS BIGINT), 0) AS added,
           COALESCE(TRY_CAST(c.summary['deleted-records'] AS BIGINT), 0) AS deleted,
           TRY_CAST(c.summary['total-records'] AS BIGINT) AS total
    FROM snapshot_log c JOIN snapshot_log p ON p.snapshot_id = c.parent_id
)
SELECT *, CASE WHEN total IS NULL OR parent_total IS NULL THEN 'unknown'
               WHEN total = parent_total + added - deleted THEN 'ok' ELSE 'mismatch' END AS status
FROM j WHERE status <> 'ok'
"""


def table_size_month_end(spark: SparkSession, data_dir: str) -> DataFrame:
    """Record count of every table at each month end."""
    return SN.table_size_month_end(_log(spark, data_dir), _refs(spark, data_dir), session_time_zone(spark))


TABLE_SIZE_MONTH_END_SQL = """
WITH b AS (
    SELECT table_name, snapshot_id, made_current_at,
           CAST(date_trunc('month', timezone('UTC', made_current_at)) + INTERVAL 1 MONTH AS DATE) AS month_end
    FROM snapshot_refs
),
ends AS (
    SELECT t.table_name, CAST(e.me AS DATE) AS month_end
    FROM (SELECT table_name, min(month_end) AS first_end FROM b GROUP BY table_name) t,
         LATERAL (SELECT unnest(generate_series(CAST(t.first_end AS TIMESTAMP),
                                                CAST((SELECT max(month_end) FROM b) AS TIMESTAMP), INTERVAL 1 MONTH)) AS me) e
),
pick AS (
    SELECT e.table_name, e.month_end,
           (SELECT arg_max(b.snapshot_id, (b.made_current_at, b.snapshot_id)) FROM b
            WHERE b.table_name = e.table_name AND timezone('UTC', b.made_current_at) < CAST(e.month_end AS TIMESTAMP)) AS snapshot_id
    FROM ends e
)
SELECT p.table_name, strftime(p.month_end - INTERVAL 1 MONTH, '%Y-%m') AS month, p.snapshot_id,
       TRY_CAST(l.summary['total-records'] AS BIGINT) AS total_records
FROM pick p LEFT JOIN snapshot_log l ON l.snapshot_id = p.snapshot_id
"""


def commit_activity_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Commits and records added per table, UTC month and operation."""
    return SN.commit_activity(_log(spark, data_dir), session_time_zone(spark))


COMMIT_ACTIVITY_BY_MONTH_SQL = """
SELECT table_name, strftime(timezone('UTC', committed_at), '%Y-%m') AS month, operation, COUNT(*) AS commits,
       CAST(COALESCE(SUM(TRY_CAST(summary['added-records'] AS BIGINT)), 0) AS BIGINT) AS added_records
FROM snapshot_log GROUP BY 1, 2, 3
"""
