"""Structured Streaming versions of the feed jobs.

Feeds land as Parquet files in a landing folder; each job reads them with the
feed's declared schema (``readStream``), applies the same standardization as
the batch jobs, and keeps its progress in a checkpoint folder, so a stopped
job restarts where it left off.

* Stateless steps write to the built-in Parquet sink, which commits each
  micro-batch exactly once through its metadata log.
* Keyed state (current versions, latest procedure per patient, flags,
  counts) lives in ``CurrentTable`` upserts driven by ``foreachBatch``.  Each
  micro-batch is committed once under its epoch id, so a micro-batch replayed
  after a restart is skipped and nothing is lost or written twice.

``run_available`` processes everything that has landed (``availableNow``) and
returns when done; the same queries run continuously with another trigger.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortkit.config import CohortConfig
from cohortkit.functions.sequences import with_running_agg
from cohortkit.operators import contract as ct
from cohortkit.operators import standardize as st
from cohortkit.operators.summaries import stratum_summary
from cohortkit.operators.upsert import CurrentTable
from cohortkit.plans import cohort as ch
from cohortkit.plans.analytics import flags_for
from cohortkit.sources import feeds, storage

EPOCH = "epoch="
STATE_STORE = "spark.sql.streaming.stateStore.providerClass"


def read_feed_stream(spark: SparkSession, landing: str, feed: str, files_per_batch: int | None = None) -> DataFrame:
    """Stream the Parquet files landing under ``landing`` with ``feed``'s
    declared schema, oldest files first.

    ``landing`` is a folder or a pattern of folders, one per load.  A micro-batch
    takes ``files_per_batch`` files, by default as many as the largest load has:
    their number follows the loads, not the files that a load was written in."""
    return (spark.readStream.schema(feeds.SCHEMAS[feed])
            .option("maxFilesPerTrigger", files_per_batch or storage.most_files(spark, landing))
            .option("latestFirst", "false")
            .parquet(landing))


def run_available(writer, checkpoint: str):
    """Start ``writer`` with an available-now trigger and wait until every
    landed file is processed."""
    q = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    q.awaitTermination()
    if q.exception() is not None:
        raise q.exception()
    return q


def _once(spark: SparkSession, root: str, epoch: int, write: Callable[[str], None]) -> str:
    """Write one micro-batch's output exactly once under ``root``."""
    final = f"{root}/{EPOCH}{epoch:010d}"
    if not storage.exists(spark, final):
        staging = f"{root}/{storage.STAGING_PREFIX}{epoch:010d}-{uuid.uuid4().hex[:8]}"
        write(staging)
        storage.rename(spark, staging, final)
    return final


def _read_epochs(spark: SparkSession, root: str, schema) -> DataFrame:
    parts = [f"{root}/{d}" for d in storage.list_dirs(spark, root, EPOCH)]
    if not parts:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(*parts)


# -- stateless --------------------------------------------------------------

def standardize_procedures_stream(spark: SparkSession, landing: str, out: str,
                                  cfg: CohortConfig) -> DataFrame:
    """Standardize procedure rows as they land into an append-only sink."""
    rows = ch.standardize_procedures(read_feed_stream(spark, landing, feeds.PROCEDURES), cfg) \
        .select(*ch.PROCEDURE_COLUMNS)
    run_available(rows.writeStream.format("parquet").option("path", f"{out}/sink"),
                  f"{out}/checkpoint")
    return spark.read.schema(rows.schema).parquet(f"{out}/sink")


def dedup_procedures_stream(spark: SparkSession, landing: str, out: str, cfg: CohortConfig) -> DataFrame:
    """Keep each (procedure id, load instant) once, however late a file lands.
    The seen keys stay in the state store; no watermark drops late rows."""
    rows = ch.standardize_procedures(read_feed_stream(spark, landing, feeds.PROCEDURES), cfg) \
        .select(*ch.PROCEDURE_COLUMNS)
    deduped = rows.dropDuplicates(["procedure_id", "loaded_at"])
    # All keys ever seen outgrow the executors' heaps, so their state is kept in files.
    kept = spark.conf.get(STATE_STORE)
    spark.conf.set(STATE_STORE, "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")
    try:
        run_available(deduped.writeStream.format("parquet").option("path", f"{out}/sink"),
                      f"{out}/checkpoint")
    finally:
        spark.conf.set(STATE_STORE, kept)
    return spark.read.schema(rows.schema).parquet(f"{out}/sink")


PROCEDURE_RULE_COLUMNS = ("procedure_id", "patient_id", "hospital_id", "joint_type")


def validate_procedures_stream(spark: SparkSession, landing: str, out: str, cfg: CohortConfig) -> DataFrame:
    """Route standardized rows to clean and quarantine sinks by the contract
    rules on procedure columns; returns every row with its validity."""
    contract = cfg.contract.restricted_to(PROCEDURE_RULE_COLUMNS)
    rows = ch.standardize_procedures(read_feed_stream(spark, landing, feeds.PROCEDURES), cfg) \
        .select(*ch.PROCEDURE_COLUMNS).withColumn("valid", ct.all_rules_pass(contract))

    def route(batch: DataFrame, epoch: int) -> None:
        _once(spark, f"{out}/clean", epoch, lambda p: batch.where("valid").write.parquet(p))
        _once(spark, f"{out}/quarantine", epoch, lambda p: batch.where("not valid").write.parquet(p))

    run_available(rows.writeStream.foreachBatch(route), f"{out}/checkpoint")
    return _read_epochs(spark, f"{out}/clean", rows.schema).unionByName(
        _read_epochs(spark, f"{out}/quarantine", rows.schema))


# -- keyed state -------------------------------------------------------------

def _upsert_stream(spark: SparkSession, rows: DataFrame, out: str, key: str, order, columns) -> DataFrame:
    table = CurrentTable(spark, f"{out}/current", key, order, columns)

    def merge(batch: DataFrame, epoch: int) -> None:
        table.merge(f"{epoch:010d}", batch)

    run_available(rows.writeStream.foreachBatch(merge), f"{out}/checkpoint")
    return table.current(schema=rows.select(*columns).schema)


def procedure_upsert_stream(spark: SparkSession, landing: str, out: str, cfg: CohortConfig) -> DataFrame:
    """Keep the newest loaded version of every procedure."""
    rows = ch.standardize_procedures(read_feed_stream(spark, landing, feeds.PROCEDURES), cfg)
    return _upsert_stream(spark, rows, out, "procedure_id", [F.col("loaded_at").desc_nulls_last()],
                          ch.PROCEDURE_COLUMNS)


def patient_upsert_stream(spark: SparkSession, landing: str, out: str, cfg: CohortConfig) -> DataFrame:
    """Keep the newest loaded record of every patient."""
    rows = ch.standardize_patients(read_feed_stream(spark, landing, feeds.PATIENTS), cfg)
    return _upsert_stream(spark, rows, out, "patient_id", [F.col("loaded_at").desc_nulls_last()],
                          ch.PATIENT_COLUMNS)


def latest_per_patient_stream(spark: SparkSession, landing: str, out: str, cfg: CohortConfig) -> DataFrame:
    """Maintain each patient's latest procedure; a late row with an older
    date never displaces a newer one."""
    rows = ch.standardize_procedures(read_feed_stream(spark, landing, feeds.PROCEDURES), cfg)
    return _upsert_stream(spark, rows, out, "patient_id", st.latest_procedure_order(),
                          ch.PROCEDURE_COLUMNS)


LATE_AFTER_DAYS = 7


def latest_by_instant(rows: DataFrame) -> DataFrame:
    return rows.groupBy("loaded_at").agg(F.max("procedure_date").alias("_d"))


def late_flags(rows: DataFrame, earlier: DataFrame | None = None, instants: DataFrame | None = None) -> DataFrame:
    """Each row's watermark (the latest procedure date among rows loaded
    strictly earlier, minus seven days) and whether its date is before it.
    ``earlier`` has the latest date of every load instant of earlier batches;
    an instant may go on in this one.  Those before this batch count as one, which
    has no instant and sorts first.  ``instants`` has ``latest_by_instant`` of the rows
    where it was written before."""
    instants = latest_by_instant(rows) if instants is None else instants.select("loaded_at", "_d")
    if earlier is not None:
        first = instants.agg(F.min("loaded_at").alias("_first"))        # one row
        known = earlier.crossJoin(F.broadcast(first)).select(
            F.when(F.col("loaded_at") >= F.col("_first"), F.col("loaded_at")).alias("loaded_at"), "_d")
        instants = instants.union(known).groupBy("loaded_at").agg(F.max("_d").alias("_d"))
    running = with_running_agg(instants.withColumn("_all", F.lit(0)), "_all", ["loaded_at"],
                               F.col("_d"), "_before", "max", include_current=False)
    marks = running.select("loaded_at", F.date_sub("_before", LATE_AFTER_DAYS).alias("watermark"))
    # One row per load instant; joined back on it.
    out = rows.join(marks, "loaded_at", "left")
    return out.select("procedure_id", "patient_id", "procedure_date", "loaded_at", "watermark",
                      F.coalesce(F.col("procedure_date") < F.col("watermark"), F.lit(False)).alias("late"))


def late_rows_stream(spark: SparkSession, landing: str, out: str, cfg: CohortConfig) -> DataFrame:
    """Split rows into on-time and late against the seven-day watermark;
    late rows go to their own sink.  The latest date of each load instant is
    kept per micro-batch, so restarts resume with it."""
    rows = ch.standardize_procedures(read_feed_stream(spark, landing, feeds.PROCEDURES), cfg)
    schema = "procedure_id string, patient_id string, procedure_date date, loaded_at timestamp, " \
             "watermark date, late boolean"

    def split(batch: DataFrame, epoch: int) -> None:
        _once(spark, f"{out}/maxdate", epoch, lambda p: latest_by_instant(batch)
              .withColumn("_epoch", F.lit(epoch).cast("long")).write.parquet(p))
        dates = _read_epochs(spark, f"{out}/maxdate", "loaded_at timestamp, _d date, _epoch long")
        flagged = late_flags(batch, dates.where(F.col("_epoch") < epoch), dates.where(F.col("_epoch") == epoch)).persist()
        _once(spark, f"{out}/on_time", epoch, lambda p: flagged.where(~F.col("late")).write.parquet(p))
        _once(spark, f"{out}/late", epoch, lambda p: flagged.where(F.col("late")).write.parquet(p))
        flagged.unpersist()

    run_available(rows.writeStream.foreachBatch(split), f"{out}/checkpoint")
    return _read_epochs(spark, f"{out}/on_time", schema).unionByName(_read_epochs(spark, f"{out}/late", schema))


def _tagged_union(spark: SparkSession, streams: dict[str, DataFrame]) -> DataFrame:
    out = None
    for tag, df in streams.items():
        t = df.withColumn("_feed", F.lit(tag))
        out = t if out is None else out.unionByName(t, allowMissingColumns=True)
    return out


def readmission_flags_stream(spark: SparkSession, proc_landing: str, readm_landing: str, out: str,
                             cfg: CohortConfig) -> DataFrame:
    """Flag 90-day readmissions while both feeds arrive in any order.  Both
    sides are kept as state tables; each micro-batch recomputes the flags of
    the procedures it touches (its own procedures and those its readmissions
    refer to) and upserts them."""
    procs = ch.standardize_procedures(read_feed_stream(spark, proc_landing, feeds.PROCEDURES), cfg) \
        .select(*ch.PROCEDURE_COLUMNS)
    readms = ch.standardize_readmissions(read_feed_stream(spark, readm_landing, feeds.READMISSIONS), cfg) \
        .select(*ch.READMISSION_COLUMNS)
    both = _tagged_union(spark, {"p": procs, "r": readms.withColumnRenamed("loaded_at", "r_loaded_at")})
    current = CurrentTable(spark, f"{out}/procedures", "procedure_id",
                         [F.col("loaded_at").desc_nulls_last()], ["procedure_id", "procedure_date", "loaded_at"])
    readm_schema = readms.schema
    flag_cols = ["procedure_id", "procedure_date", "readmit_90day", "days_to_readmission",
                 "n_readmissions", "_epoch"]
    flags = CurrentTable(spark, f"{out}/flags", "procedure_id", [F.col("_epoch").desc()], flag_cols)

    def update(batch: DataFrame, epoch: int) -> None:
        p = batch.where(F.col("_feed") == "p").select(*ch.PROCEDURE_COLUMNS)
        r = batch.where(F.col("_feed") == "r").select(
            "procedure_id", "readmission_date", "readmit_icd10", F.col("r_loaded_at").alias("loaded_at"))
        _once(spark, f"{out}/readmissions", epoch, lambda path: r.write.parquet(path))
        current.merge(f"{epoch:010d}", p)
        touched = p.select("procedure_id").unionByName(r.select("procedure_id")) \
            .where(F.col("procedure_id").isNotNull()).distinct()
        cur = current.current(schema=procs.select(*current.columns).schema, keys=touched)
        all_r = _read_epochs(spark, f"{out}/readmissions", readm_schema).join(touched, "procedure_id", "left_semi")
        flags.merge(f"{epoch:010d}", flags_for(cur, all_r).withColumn("_epoch", F.lit(epoch).cast("long")))

    run_available(both.writeStream.foreachBatch(update), f"{out}/checkpoint")
    final_schema = "procedure_id string, procedure_date date, readmit_90day int, " \
                   "days_to_readmission int, n_readmissions bigint, _epoch long"
    return flags.current(schema=final_schema).drop("_epoch")


def daily_volume_stream(spark: SparkSession, landing: str, out: str, cfg: CohortConfig) -> DataFrame:
    """Daily procedure counts per hospital that follow the current version of
    each procedure.  Each micro-batch appends +1/-1 deltas for the versions it
    adds and replaces, so counts move with corrections and late rows."""
    rows = ch.standardize_procedures(read_feed_stream(spark, landing, feeds.PROCEDURES), cfg) \
        .select(*ch.PROCEDURE_COLUMNS)
    columns = ["procedure_id", "hospital_id", "procedure_date", "loaded_at"]
    current = CurrentTable(spark, f"{out}/procedures", "procedure_id", [F.col("loaded_at").desc_nulls_last()], columns)
    delta_schema = "hospital_id string, procedure_date date, delta long"

    def update(batch: DataFrame, epoch: int) -> None:
        newest = st.latest_load_per_key(batch.select(*columns), "procedure_id")
        if not storage.exists(spark, f"{out}/deltas/{EPOCH}{epoch:010d}"):
            before = current.current(schema=rows.select(*columns).schema, keys=batch.select("procedure_id")).alias("o")
            j = newest.alias("n").join(before, "procedure_id", "left")
            wins = F.col("o.loaded_at").isNull() | (F.col("n.loaded_at") > F.col("o.loaded_at"))
            added = j.where(wins).select(F.col("n.hospital_id").alias("hospital_id"),
                                         F.col("n.procedure_date").alias("procedure_date"),
                                         F.lit(1).cast("long").alias("delta"))
            removed = j.where(wins & F.col("o.loaded_at").isNotNull()).select(
                F.col("o.hospital_id").alias("hospital_id"), F.col("o.procedure_date").alias("procedure_date"),
                F.lit(-1).cast("long").alias("delta"))
            deltas = added.unionByName(removed).where(F.col("procedure_date").isNotNull()) \
                .groupBy("hospital_id", "procedure_date").agg(F.sum("delta").alias("delta"))
            _once(spark, f"{out}/deltas", epoch, lambda p: deltas.write.parquet(p))
        current.merge(f"{epoch:010d}", batch)

    run_available(rows.writeStream.foreachBatch(update), f"{out}/checkpoint")
    return (_read_epochs(spark, f"{out}/deltas", delta_schema)
            .groupBy("hospital_id", "procedure_date").agg(F.sum("delta").alias("n_procedures"))
            .where(F.col("n_procedures") > 0))


def cohort_summary_stream(spark: SparkSession, landings: dict[str, str], out: str,
                          cfg: CohortConfig) -> DataFrame:
    """Keep the per-joint-type cohort summary current while the three feeds
    stream in: each micro-batch appends its standardized rows to the feed
    tables, updates the latest procedure per patient and publishes a fresh
    summary over everything seen so far."""
    procs = ch.standardize_procedures(read_feed_stream(spark, landings[feeds.PROCEDURES], feeds.PROCEDURES), cfg) \
        .select(*ch.PROCEDURE_COLUMNS)
    readms = ch.standardize_readmissions(
        read_feed_stream(spark, landings[feeds.READMISSIONS], feeds.READMISSIONS), cfg).select(*ch.READMISSION_COLUMNS)
    pats = ch.standardize_patients(read_feed_stream(spark, landings[feeds.PATIENTS], feeds.PATIENTS), cfg) \
        .select(*ch.PATIENT_COLUMNS)
    schemas = {"p": procs.schema, "r": readms.schema, "t": pats.schema}
    cols = {"p": ch.PROCEDURE_COLUMNS, "r": ch.READMISSION_COLUMNS, "t": ch.PATIENT_COLUMNS}
    renamed = {"p": procs,
               "r": readms.select(*[F.col(c).alias(f"r_{c}") for c in ch.READMISSION_COLUMNS]),
               "t": pats.select(*[F.col(c).alias(f"t_{c}") for c in ch.PATIENT_COLUMNS])}
    both = _tagged_union(spark, renamed)
    latest = CurrentTable(spark, f"{out}/latest", "patient_id", st.latest_procedure_order(), ch.PROCEDURE_COLUMNS)

    def update(batch: DataFrame, epoch: int) -> None:
        for tag in ("p", "r", "t"):
            pre = "" if tag == "p" else f"{tag}_"
            part = batch.where(F.col("_feed") == tag).select(
                *[F.col(f"{pre}{c}").alias(c) for c in cols[tag]])
            _once(spark, f"{out}/feeds/{tag}", epoch, lambda path, d=part: d.write.parquet(path))
        latest.merge(f"{epoch:010d}",
                     spark.read.schema(schemas["p"]).parquet(f"{out}/feeds/p/{EPOCH}{epoch:010d}"))
        run = ch.CohortRun.from_standardized(
            _read_epochs(spark, f"{out}/feeds/p", schemas["p"]),
            _read_epochs(spark, f"{out}/feeds/r", schemas["r"]),
            _read_epochs(spark, f"{out}/feeds/t", schemas["t"]), cfg, materialize=True,
            latest=latest.current(schema=schemas["p"]))
        clean = run.clean_columns(ch.STRATUM, *ch.MEASURES)
        _once(spark, f"{out}/summary", epoch, lambda path: stratum_summary(clean, ch.STRATUM).write.parquet(path))

    run_available(both.writeStream.foreachBatch(update), f"{out}/checkpoint")
    last = storage.list_dirs(spark, f"{out}/summary", EPOCH)
    if not last:
        raise RuntimeError("no data streamed")
    return spark.read.parquet(f"{out}/summary/{last[-1]}").orderBy(F.col(ch.STRATUM).asc_nulls_last())

