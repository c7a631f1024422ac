"""Analysis of versioned-table commit logs.

``log``: one row per snapshot (snapshot_id, table_name, parent_id, committed_at,
operation, summary map).  ``refs``: one row each time a snapshot became a
table's current one (table_name, snapshot_id, made_current_at).

Ancestry is resolved by binary lifting: level k maps every snapshot to its
2^k-th ancestor, built by joining level k-1 with itself, and each table's set
of current ancestors doubles its reach per round.  Rounds grow with the log of
the longest chain, each round is a join keyed by snapshot id (unique, so no
skew), and every level is checkpointed so plans stay flat.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lakeloom.functions.calendar import utc_wall_time
from lakeloom.operators.ordering import latest_before


def summary_number(key: str, summary: str = "summary") -> Column:
    """A summary value read as a whole number; null when missing or not a number."""
    return F.col(summary).getItem(key).try_cast("long")


def list_snapshots(log: DataFrame) -> DataFrame:
    """Every snapshot with its record counts read from the summary map."""
    return log.select(
        "table_name", "snapshot_id", "parent_id", "committed_at", "operation",
        summary_number("added-records").alias("added_records"),
        summary_number("deleted-records").alias("deleted_records"),
        summary_number("total-records").alias("total_records"),
    ).orderBy("table_name", "committed_at", "snapshot_id")


def current_refs(refs: DataFrame) -> DataFrame:
    """Per table, the ref with the latest made_current_at (ties: larger snapshot id)."""
    best = refs.groupBy("table_name").agg(F.max(F.struct("made_current_at", "snapshot_id")).alias("_c"))
    return best.select("table_name", F.col("_c.snapshot_id").alias("snapshot_id"), F.col("_c.made_current_at").alias("made_current_at"))


def refs_as_of(refs: DataFrame, as_of: Column) -> DataFrame:
    """Per table, the ref current at ``as_of``; tables created later are absent."""
    return current_refs(refs.where(F.col("made_current_at") <= as_of))


def _checkpoint(df: DataFrame) -> DataFrame:
    from lakeloom.session import checkpoint_root

    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def current_ancestors(log: DataFrame, current: DataFrame) -> DataFrame:
    """(table_name, ancestor_id, in_log) for every ancestor of each table's current snapshot.

    ``current`` has (table_name, snapshot_id).  The walk follows parent_id and stops
    at a null parent or at an id absent from the log; that last id still counts.
    """
    in_log = log.select(F.col("snapshot_id").alias("node")).distinct()
    lift = _checkpoint(
        log.where(F.col("parent_id").isNotNull()).select(F.col("snapshot_id").alias("node"), F.col("parent_id").alias("up"))
    )
    reached = _checkpoint(current.select("table_name", F.col("snapshot_id").alias("anc")).distinct())
    while True:
        step = reached.join(lift, reached["anc"] == lift["node"], "inner").select("table_name", F.col("up").alias("anc"))
        new = step.join(reached, ["table_name", "anc"], "left_anti").distinct()
        new = _checkpoint(new)
        if new.isEmpty():
            break
        reached = reached.unionByName(new)  # each part is stored already
        a, b = lift.alias("a"), lift.alias("b")
        lift = _checkpoint(
            a.join(b, F.col("a.up") == F.col("b.node"), "inner").select(F.col("a.node").alias("node"), F.col("b.up").alias("up"))
        )
    return reached.join(in_log.withColumn("in_log", F.lit(True)), reached["anc"] == in_log["node"], "left").select(
        "table_name", F.col("anc").alias("ancestor_id"), F.coalesce("in_log", F.lit(False)).alias("in_log")
    )


def history_ancestry(log: DataFrame, refs: DataFrame) -> DataFrame:
    """Each distinct ref with the snapshot's parent and whether it is a current ancestor."""
    anc = current_ancestors(log, current_refs(refs)).select(
        "table_name", F.col("ancestor_id").alias("snapshot_id"), F.lit(True).alias("is_current_ancestor")
    )
    parents = log.select("snapshot_id", "parent_id")
    distinct_refs = refs.select("table_name", "snapshot_id", "made_current_at").distinct()
    return (
        distinct_refs.join(parents, "snapshot_id", "left")
        .join(anc, ["table_name", "snapshot_id"], "left")
        .select("table_name", "snapshot_id", "made_current_at", "parent_id",
                F.coalesce("is_current_ancestor", F.lit(False)).alias("is_current_ancestor"))
    )


def current_state(log: DataFrame, refs: DataFrame) -> DataFrame:
    """Per table: current snapshot, when it became current, its operation, records and chain length."""
    cur = current_refs(refs)
    chain = (
        current_ancestors(log, cur).where("in_log").groupBy("table_name").agg(F.count(F.lit(1)).alias("chain_length"))
    )
    details = log.select("snapshot_id", "operation", summary_number("total-records").alias("total_records"))
    return (
        cur.join(details, "snapshot_id", "left")
        .join(chain, "table_name", "left")
        .select(
            "table_name", F.col("snapshot_id").alias("current_snapshot_id"), "made_current_at", "operation",
            "total_records", F.coalesce("chain_length", F.lit(0)).cast("long").alias("chain_length"),
        )
    )


def snapshot_as_of(log: DataFrame, refs: DataFrame, as_of: Column) -> DataFrame:
    """Per table, the snapshot current at ``as_of`` and its record count."""
    cur = refs_as_of(refs, as_of)
    totals = log.select("snapshot_id", summary_number("total-records").alias("total_records"))
    return cur.join(totals, "snapshot_id", "left").select("table_name", "snapshot_id", "made_current_at", "total_records")


def rollback_events(log: DataFrame, refs: DataFrame, session_tz: str = "UTC") -> DataFrame:
    """Refs that point a table back at a snapshot committed before that moment."""
    distinct_refs = refs.select("table_name", "snapshot_id", "made_current_at").distinct()
    day = F.date_trunc("day", utc_wall_time("made_current_at", session_tz))
    prev = latest_before(distinct_refs, ["table_name"], "made_current_at", "snapshot_id", day, out="replaced_snapshot_id")
    back = distinct_refs.join(log.select("snapshot_id", "committed_at"), "snapshot_id", "inner").where(
        F.col("committed_at") < F.col("made_current_at")
    )
    return back.join(prev.select("table_name", "made_current_at", "replaced_snapshot_id"), ["table_name", "made_current_at"], "left").select(
        "table_name", "snapshot_id", "committed_at", "made_current_at", "replaced_snapshot_id"
    )


def dangling_parents(log: DataFrame) -> DataFrame:
    """Snapshots whose parent id is no longer in the log."""
    ids = log.select(F.col("snapshot_id").alias("parent_id"))
    return log.where(F.col("parent_id").isNotNull()).join(ids, "parent_id", "left_anti").select(
        "table_name", "snapshot_id", "parent_id", "committed_at"
    )


def summary_consistency(log: DataFrame) -> DataFrame:
    """Snapshots whose total is not parent total + added - deleted ('mismatch'), or cannot be checked ('unknown')."""
    child = log.select(
        "table_name", "snapshot_id", "parent_id",
        F.coalesce(summary_number("added-records"), F.lit(0)).alias("added"),
        F.coalesce(summary_number("deleted-records"), F.lit(0)).alias("deleted"),
        summary_number("total-records").alias("total"),
    )
    parent = log.select(F.col("snapshot_id").alias("parent_id"), summary_number("total-records").alias("parent_total"))
    joined = child.join(parent, "parent_id", "inner")
    status = (
        F.when(F.col("total").isNull() | F.col("parent_total").isNull(), F.lit("unknown"))
        .when(F.col("total") == F.col("parent_total") + F.col("added") - F.col("deleted"), F.lit("ok"))
        .otherwise(F.lit("mismatch"))
    )
    return joined.select("table_name", "snapshot_id", "parent_total", "added", "deleted", "total", status.alias("status")).where(
        F.col("status") != "ok"
    )


def table_size_month_end(log: DataFrame, refs: DataFrame, session_tz: str = "UTC") -> DataFrame:
    """Record count of every table at each month end, from the snapshot current at that instant.

    Each ref is assigned to the first month end after it; the latest ref per
    (table, month end) is carried forward by a running max over that table's
    months, a window whose size is the number of months, not of refs.
    """
    month_start = F.trunc(F.to_date(utc_wall_time("made_current_at", session_tz)), "month")
    bucketed = refs.select("table_name", "snapshot_id", "made_current_at", F.add_months(month_start, 1).alias("month_end"))
    last_in_month = bucketed.groupBy("table_name", "month_end").agg(
        F.max(F.struct("made_current_at", "snapshot_id")).alias("_last")
    )
    final_end = bucketed.agg(F.max("month_end")).scalar()
    firsts = bucketed.groupBy("table_name").agg(F.min("month_end").alias("_first"))
    calendar = firsts.select(
        "table_name", F.explode(F.sequence(F.col("_first"), final_end, F.expr("INTERVAL 1 MONTH"))).alias("month_end")
    )
    w = Window.partitionBy("table_name").orderBy("month_end").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    carried = calendar.join(last_in_month, ["table_name", "month_end"], "left").select(
        "table_name", "month_end", F.max("_last").over(w).alias("_cur")
    )
    totals = log.select(F.col("snapshot_id").alias("_sid"), summary_number("total-records").alias("total_records"))
    return carried.join(totals, F.col("_cur.snapshot_id") == F.col("_sid"), "left").select(
        "table_name",
        F.date_format(F.add_months(F.col("month_end"), -1), "yyyy-MM").alias("month"),
        F.col("_cur.snapshot_id").alias("snapshot_id"),
        "total_records",
    )


def commit_activity(log: DataFrame, session_tz: str = "UTC") -> DataFrame:
    """Commits and records added per table, UTC month and operation."""
    month = F.date_format(utc_wall_time("committed_at", session_tz), "yyyy-MM")
    return log.groupBy("table_name", month.alias("month"), "operation").agg(
        F.count(F.lit(1)).alias("commits"),
        F.coalesce(F.sum(summary_number("added-records")), F.lit(0)).cast("long").alias("added_records"),
    )
