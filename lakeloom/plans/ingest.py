"""Loading raw CSV deliveries into the Bronze table, and the whole medallion run.

Every run writes one folder of Bronze (``run=<name>``) and one of the quarantine, so
folders grow with runs, not with deliveries.  A run that is repeated after a failure
writes the same folders again instead of adding copies.

A ledger of loaded deliveries (file_name, arrived_at, rows_written, loaded_at) lets an
incremental job skip what is already in Bronze.  It also numbers the runs: a run that
was never recorded gives its number, and with it its folders, to the next one.
"""

from __future__ import annotations

import datetime as _dt
import uuid
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeloom.plans import medallion as M
from lakeloom.plans.versioned import VersionedTable
from lakeloom.sources import delivery as D
from lakeloom.sources.sinks import list_dirs, path_exists, rename
from lakeloom.sources.tables import BRONZE_SCHEMA

RUN = "run"
DELIVERY = ["file_name", "arrived_at"]
LEDGER_SCHEMA = "file_name string, arrived_at timestamp, rows_written bigint, loaded_at timestamp"


def _stamp(now: _dt.datetime | None) -> Column:
    return F.current_timestamp() if now is None else F.lit(now).cast("timestamp")


def write_run(rows: DataFrame, path: str, run: str) -> None:
    """Write the rows of one run into its own folder of a table; the same run written again replaces them."""
    rows.write.mode("overwrite").parquet(f"{path}/{RUN}={run}")


def replace_table(rows: DataFrame, path: str, run: str) -> None:
    """Replace a whole table of runs by the rows of one run."""
    rows.withColumn(RUN, F.lit(run)).write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy(RUN).parquet(path)


def read_bronze(spark: SparkSession, bronze_path: str) -> DataFrame:
    """The Bronze table with its business columns only."""
    return spark.read.schema(BRONZE_SCHEMA).parquet(bronze_path).select(*BRONZE_SCHEMA.fieldNames())


@dataclass
class IngestResult:
    """Where an ingestion run wrote Bronze and the quarantine, and its per-delivery report."""
    bronze_path: str
    quarantine_path: str
    report: DataFrame


def ingest_deliveries(
    spark: SparkSession, lines: DataFrame, bronze_path: str, quarantine_path: str, now: _dt.datetime | None = None
) -> IngestResult:
    """Parse every delivery into Bronze: the first delivery replaces the table, later ones append.

    Malformed lines (not seven fields) go to the quarantine table with their file,
    arrival, line number and reason.  ``report`` counts, per delivery, the lines
    of each kind and the rows written.
    """
    first = lines.agg(F.min(F.struct("arrived_at", "file_name")).alias("f")).first()["f"]
    if first is None:
        # No delivery at all: the table is replaced by an empty one.
        replace_table(D.bronze_rows(lines, _stamp(now)), bronze_path, "first")
    else:
        is_first = (F.col("arrived_at") == F.lit(first["arrived_at"])) & (F.col("file_name") == F.lit(first["file_name"]))
        replace_table(D.bronze_rows(lines.where(is_first), _stamp(now)), bronze_path, "first")
        write_run(D.bronze_rows(lines.where(~is_first), _stamp(now)), bronze_path, "later")
    D.quarantine_rows(lines).write.mode("overwrite").parquet(quarantine_path)
    return IngestResult(bronze_path, quarantine_path, D.validation_report(lines))


def seed_bronze(existing: DataFrame, bronze_path: str) -> None:
    """Store an existing Bronze table, rows as they are, as the base that later runs add to."""
    replace_table(existing.select(*BRONZE_SCHEMA.fieldNames()), bronze_path, "base")


# ------------------------------------------------------------------ ledger of deliveries


def _recorded(spark: SparkSession, ledger_path: str) -> tuple[DataFrame, int]:
    """The deliveries recorded so far, and how many runs recorded them."""
    if not path_exists(spark, ledger_path):
        return spark.createDataFrame([], LEDGER_SCHEMA), 0
    runs = sum(name.startswith(f"{RUN}=") for name in list_dirs(spark, ledger_path))
    return spark.read.schema(LEDGER_SCHEMA).parquet(ledger_path), runs


def _stage_record(pending: DataFrame, ledger_path: str, now: _dt.datetime | None) -> str:
    """Write a run's ledger entries aside, where readers of the ledger don't see them; returns the folder."""
    staged = f"{ledger_path}/_staged-{uuid.uuid4().hex}"
    rows = D.validation_report(pending).select(*DELIVERY, F.col("parsed_rows").alias("rows_written"), _stamp(now).alias("loaded_at"))
    rows.write.parquet(staged)
    return staged


def append_new_deliveries(
    spark: SparkSession, lines: DataFrame, bronze_path: str, ledger_path: str, quarantine_path: str,
    now: _dt.datetime | None = None,
) -> int:
    """Append the deliveries that the ledger does not list yet, then record them; returns how many.

    Safe to rerun after a failure at any point: the ledger takes a run whole or not
    at all, and the next run overwrites what an unrecorded one has written.
    """
    done, runs = _recorded(spark, ledger_path)
    staged = _stage_record(lines.join(done, DELIVERY, "left_anti"), ledger_path, now)
    new = spark.read.schema(LEDGER_SCHEMA).parquet(staged)
    added = new.count()
    if added:
        pending = lines.join(new, DELIVERY, "left_semi")
        write_run(D.bronze_rows(pending, _stamp(now)), bronze_path, f"load-{runs}")
        write_run(D.quarantine_rows(pending), quarantine_path, f"load-{runs}")
        rename(spark, staged, f"{ledger_path}/{RUN}={runs}")
    return added


def replace_resent_files(
    table: VersionedTable, lines: DataFrame, ledger_path: str, quarantine_path: str, now: _dt.datetime | None = None
) -> int:
    """Load deliveries into a versioned Bronze table, each replacing its file's earlier rows; returns how many.

    Only the latest delivery of a file counts: earlier ones in ``lines`` are neither
    loaded nor quarantined, and one that turns up after a later one changes nothing.
    All files are exchanged in one version, and other files' rows stay untouched.  A
    run that stops before it is recorded is repeated whole, with the same result.
    """
    spark = table.spark
    if not table.exists():
        table.create(spark.createDataFrame([], BRONZE_SCHEMA))
    done, runs = _recorded(spark, ledger_path)
    applied = done.groupBy("file_name").agg(F.max("arrived_at").alias("applied_at"))
    latest = lines.groupBy("file_name").agg(F.max("arrived_at").alias("arrived_at")).join(applied, "file_name", "left")
    due = latest.where("applied_at is null or arrived_at > applied_at").select(*DELIVERY)
    staged = _stage_record(lines.join(due, DELIVERY, "left_semi"), ledger_path, now)
    new = spark.read.schema(LEDGER_SCHEMA).parquet(staged)
    replaced = new.count()
    if replaced:
        pending = lines.join(new, DELIVERY, "left_semi")
        write_run(D.quarantine_rows(pending), quarantine_path, f"load-{runs}")
        table.replace_matching(new.select(F.col("file_name").alias("source_file")), D.bronze_rows(pending, _stamp(now)))
        rename(spark, staged, f"{ledger_path}/{RUN}={runs}")
    return replaced


@dataclass
class MedallionPaths:
    """Locations of the Bronze, quarantine, Silver and Gold tables under one root."""
    root: str

    @property
    def bronze(self) -> str:
        return f"{self.root}/bronze"

    @property
    def quarantine(self) -> str:
        return f"{self.root}/quarantine"

    @property
    def silver(self) -> str:
        return f"{self.root}/silver"

    @property
    def gold(self) -> str:
        return f"{self.root}/gold"


LAYERS = ("bronze", "silver", "gold")


def run_medallion(
    spark: SparkSession, lines: DataFrame, dim: DataFrame, root: str, start: str = "bronze",
    now: _dt.datetime | None = None,
) -> dict:
    """Run Bronze, Silver and Gold in order, or restart at Silver or Gold from the stored layers.

    Each layer is written only after the layers before it; a failing layer leaves
    the earlier ones as they were.  Returns the cleaning report of the Silver step.
    """
    if start not in LAYERS:
        raise ValueError(f"start must be one of {LAYERS}")
    paths = MedallionPaths(root)
    report: dict = {}
    if start == "bronze":
        ingest_deliveries(spark, lines, paths.bronze, paths.quarantine, now)
    if start in ("bronze", "silver"):
        report = M.build_silver(spark, read_bronze(spark, paths.bronze), dim, paths.silver, now).report
    M.build_gold(spark, spark.read.parquet(paths.silver), paths.gold, now)
    return report
