"""Jobs that write tables: the full cohort build, the export, the batch
upserts and the incremental refresh.

Outputs live below the session's shared working folder
(``spark.checkpoint.dir``), keyed by a fingerprint of the input files, and
are published atomically (see ``cohortkit.sources.storage``): a run that
stops part-way leaves only an unpublished staging folder, and rerunning
publishes a complete new version.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortkit.config import load_config
from cohortkit.functions.frames import join_null_safe
from cohortkit.operators import contract as ct
from cohortkit.operators import standardize as st
from cohortkit.operators.upsert import CurrentTable, load_batches
from cohortkit.plans.cohort import (FEATURE_COLUMNS, PATIENT_COLUMNS, PROCEDURE_COLUMNS,
                                    READMISSION_COLUMNS, STRATUM, CohortRun, output_root, standardize_procedures)
from cohortkit.session import new_run_id, work_root
from cohortkit.sources import feeds, storage

# Output tables of a cohort build, in the order they are written.
BUILD_TABLES = ("procedures", "readmissions", "patients", "latest", "clean", "quarantine",
                "reasons", "imputed", "ledger", "summary", "report")


def write_cohort(std: CohortRun, staging: str, latest: DataFrame | None = None) -> None:
    """Write every cohort table below ``staging``: the standardized feeds of
    ``std``, then all others from what was written.  The feature table is
    materialized once, so clean and quarantine partition exactly the same rows
    and every later table derives from that one copy."""
    feed_tables = {"procedures": std.procedures.select(*PROCEDURE_COLUMNS),
                   "readmissions": std.readmissions.select(*READMISSION_COLUMNS),
                   "patients": std.patients.select(*PATIENT_COLUMNS)}
    written = {}
    for name, df in feed_tables.items():
        df.write.parquet(f"{staging}/{name}")
        written[name] = df.sparkSession.read.schema(df.schema).parquet(f"{staging}/{name}")
    run = CohortRun.from_standardized(**written, cfg=std.cfg, materialize=True, latest=latest)
    tables = {
        "latest": run.latest.select(*PROCEDURE_COLUMNS),
        "clean": run.clean,
        "quarantine": run.quarantine,
        "reasons": ct.quarantine_reasons(run.features, run.cfg.contract),
        "imputed": run.imputed,
        "ledger": run.ledger,
        "summary": run.summary,
        "report": run.report,
    }
    for name, df in tables.items():
        df.write.mode("errorifexists").parquet(f"{staging}/{name}")


def cohort_build(spark: SparkSession, folder: str) -> DataFrame:
    """Whole configured run: validate the configuration, standardize and
    write the feeds, then build, write and publish the cohort tables from the
    written feeds.  Returns the published per-joint-type summary."""
    cfg = load_config(spark, folder)          # validated before any feed row is read
    std = CohortRun(feeds.read_feeds(spark, folder), cfg)       # fails on a mapping naming a missing column
    final = storage.publish(spark, output_root(spark, "cohort_build", folder), new_run_id(),
                            lambda staging: write_cohort(std, staging))
    return spark.read.parquet(f"{final}/summary").orderBy(F.col(STRATUM).asc_nulls_last())


def read_build(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """A table of the newest published cohort build of ``folder``."""
    if table not in BUILD_TABLES:
        raise ValueError(f"a cohort build writes {BUILD_TABLES}, not {table!r}")
    path = storage.latest_version(spark, output_root(spark, "cohort_build", folder))
    if path is None:
        raise FileNotFoundError("no published cohort build")
    return spark.read.parquet(f"{path}/{table}")


def export_clean(spark: SparkSession, clean: DataFrame, root: str) -> str:
    """Write the clean cohort as Parquet partitioned by joint type and as CSV
    with a header (ISO dates, empty fields for NULL), published together as
    one new version of ``root``."""
    def write(staging: str) -> None:
        clean.write.partitionBy(STRATUM).parquet(f"{staging}/parquet")
        # Text is kept exactly: no trimming of blanks or line breaks (values
        # with them are quoted).
        (clean.write.option("header", True).option("dateFormat", "yyyy-MM-dd")
         .option("nullValue", "").option("ignoreLeadingWhiteSpace", False)
         .option("ignoreTrailingWhiteSpace", False).csv(f"{staging}/csv"))
    return storage.publish(spark, root, new_run_id(), write)


def read_export(spark: SparkSession, published: str, schema) -> DataFrame:
    """Read the Parquet half of an export back with the cohort's types."""
    return spark.read.schema(schema).parquet(f"{published}/parquet").select(*FEATURE_COLUMNS)


def cohort_export(spark: SparkSession, folder: str) -> DataFrame:
    """Export the clean cohort and return the Parquet folder read back."""
    run = CohortRun.from_folder(spark, folder, materialize=True)
    published = export_clean(spark, run.clean, output_root(spark, "cohort_export", folder))
    return read_export(spark, published, run.clean.schema)


def _upsert(spark: SparkSession, job: str, folder: str, rows: DataFrame, key: str,
            columns, period: str) -> DataFrame:
    table = CurrentTable(spark, f"{output_root(spark, job, folder)}/current", key,
                       [F.col("loaded_at").desc_nulls_last()], columns)
    for batch_id, batch in load_batches(rows, "loaded_at", period):
        table.merge(batch_id, batch)
    return table.current(schema=rows.select(*columns).schema)


def procedure_upsert(spark: SparkSession, folder: str, period: str = "year") -> DataFrame:
    """Merge the standardized procedure loads batch by batch (one batch per
    load ``period``) into the current procedure table, newest load per
    procedure id; committed batches are skipped on a rerun."""
    procs = CohortRun.from_folder(spark, folder).procedures
    return _upsert(spark, "procedure_upsert", folder, procs, "procedure_id", PROCEDURE_COLUMNS, period)


def patient_upsert(spark: SparkSession, folder: str, period: str = "year") -> DataFrame:
    """Merge the standardized patient loads batch by batch into the current
    patient table, newest record per patient id."""
    pats = CohortRun.from_folder(spark, folder).patients
    return _upsert(spark, "patient_upsert", folder, pats, "patient_id", PATIENT_COLUMNS, period)


def cohort_incremental_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Apply the rows that landed since the last call and refresh the cohort,
    ending equal to a full build on everything loaded.

    The state belongs to the folder.  Each call appends the raw rows that its log
    of a feed lacks as one batch, whatever their load instants, and a batch is
    committed by one rename.  The latest procedure per patient is a current table
    that merges new batches only; a changed configuration starts another one.
    Joins, fences, medians and summaries depend on every row, so they are rebuilt
    once, from the log, and published with the batches they contain.  Each step
    compares its own record with the one before it, so a run that stopped anywhere
    is completed by the next.
    """
    cfg = load_config(spark, folder)
    root = f"{work_root(spark)}/cohortkit/cohort_incremental_refresh/{hashlib.sha1(folder.encode()).hexdigest()[:16]}"
    rules = storage.fingerprint(spark, [feeds.table_path(folder, t) for t in (
        feeds.COLUMN_MAPPINGS, feeds.VALUE_MAPPINGS, feeds.CONTRACT_RULES)])
    raw = feeds.read_feeds(spark, folder)
    batches = {name: append_missing(df, f"{root}/feeds/{name}") for name, df in raw.by_name().items()}

    latest = CurrentTable(spark, f"{root}/latest/{rules}", "patient_id", st.latest_procedure_order(), PROCEDURE_COLUMNS)
    merged = latest.merged_batches()
    for batch in batches[feeds.PROCEDURES]:
        if batch not in merged:
            rows = read_log(raw.procedures, f"{root}/feeds/{feeds.PROCEDURES}", [batch])
            latest.merge(batch, standardize_procedures(rows, cfg))

    contents = {("configuration", rules), *((name, b) for name, applied in batches.items() for b in applied)}
    published = storage.latest_version(spark, f"{root}/cohort")
    if published is None or contents != {tuple(r) for r in spark.read.parquet(f"{published}/contents").collect()}:
        applied = [read_log(df, f"{root}/feeds/{name}", batches[name]) for name, df in raw.by_name().items()]
        std = CohortRun(feeds.RawFeeds(*applied), cfg)

        def write(staging: str) -> None:
            write_cohort(std, staging, latest.current(schema=std.procedures.select(*PROCEDURE_COLUMNS).schema))
            spark.createDataFrame(sorted(contents), "part string, batch string").coalesce(1).write.parquet(f"{staging}/contents")

        published = storage.publish(spark, f"{root}/cohort", new_run_id(), write)
    return spark.read.parquet(f"{published}/summary").orderBy(F.col(STRATUM).asc_nulls_last())


BATCH_PREFIX = "batch="


def read_log(feed: DataFrame, log: str, batches: list[str]) -> DataFrame:
    """The rows of ``feed`` that the named batches of ``log`` hold."""
    spark = feed.sparkSession
    if not batches:
        return spark.createDataFrame([], feed.schema)
    return spark.read.schema(feed.schema).parquet(*[f"{log}/{BATCH_PREFIX}{b}" for b in batches])


def missing_rows(feed: DataFrame, applied: DataFrame) -> DataFrame:
    """The rows of ``feed`` that ``applied`` lacks, counting copies.

    Both are first counted by load day.  Only the days that differ are compared
    row by row, so what is shuffled grows with the news and not with the feed.
    """
    def counts(df: DataFrame, name: str) -> DataFrame:
        return df.groupBy(F.to_date("loaded_at").alias("day")).agg(
            F.struct(F.count("*"), F.bit_xor(F.xxhash64(*df.columns))).alias(name))

    days = join_null_safe(counts(feed, "landed"), counts(applied, "known"), ["day"], "left") \
        .where(~F.col("landed").eqNullSafe(F.col("known"))).select("day")

    def of_days(df: DataFrame) -> DataFrame:
        return join_null_safe(df.withColumn("day", F.to_date("loaded_at")), days, ["day"], "left_semi").drop("day")

    return of_days(feed).exceptAll(of_days(applied))


def append_missing(feed: DataFrame, log: str) -> list[str]:
    """Append the rows that ``log`` lacks as one batch, if there are any; returns the
    ids of all its batches, oldest first."""
    spark = feed.sparkSession

    def committed() -> list[str]:
        return [d.removeprefix(BATCH_PREFIX) for d in storage.list_dirs(spark, log, BATCH_PREFIX)]

    batch = new_run_id()
    staging = f"{log}/{storage.STAGING_PREFIX}{batch}"
    known = committed()
    # An empty log lacks every row, so there is nothing to compare.
    (missing_rows(feed, read_log(feed, log, known)) if known else feed).write.parquet(staging)
    if spark.read.schema(feed.schema).parquet(staging).isEmpty():
        storage.remove(spark, staging)
    else:
        storage.rename(spark, staging, f"{log}/{BATCH_PREFIX}{batch}")
    return committed()
