"""The configured cohort run, stage by stage.

``CohortRun`` wires the operators into one lazy plan:

    raw feeds -> standardize -> latest procedure per patient
              -> audited left joins to patients and readmissions
              -> derived measures and the duration outlier flag
              -> contract validity -> clean | quarantine
              -> imputed quarantine, summaries, report

Deduplication precedes the joins and validation, so a patient whose latest
row fails the contract does not fall back to an older row.  Fences are taken
over the joined feature table before validation, so outliers stay in the
summaries.  Every stage is a property returning a ``DataFrame``; nothing runs
until the caller acts on one.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortkit.config import CohortConfig, check_mappings_against, load_config
from cohortkit.functions.columns import finite
from cohortkit.operators import contract as ct
from cohortkit.operators import impute as im
from cohortkit.operators import joins as jn
from cohortkit.operators import measures as ms
from cohortkit.operators import standardize as st
from cohortkit.operators import summaries as sm
from cohortkit.session import materialize_to, new_run_id, work_root
from cohortkit.sources import feeds, storage

PROCEDURE_COLUMNS = ["procedure_id", "patient_id", "hospital_id", "procedure_date", "joint_type",
                     "surgical_duration_min", "loaded_at"]
READMISSION_COLUMNS = ["procedure_id", "readmission_date", "readmit_icd10", "loaded_at"]
PATIENT_COLUMNS = ["patient_id", "birth_date", "height_inches", "weight_lbs", "loaded_at"]
FEATURE_COLUMNS = ["procedure_id", "patient_id", "hospital_id", "procedure_date",
                   "surgical_duration_min", "joint_type", "birth_date", "height_inches",
                   "weight_lbs", "readmission_date", "readmit_icd10", "age_at_procedure", "bmi",
                   "readmit_90day", "surgical_duration_min_outlier_iqr"]
OUTLIER_FLAG = "surgical_duration_min_outlier_iqr"
MEASURES = ["age_at_procedure", "bmi", "surgical_duration_min", "readmit_90day"]

JOINT_SOURCE_COLUMN = "joint_type_raw"
STRATUM = "joint_type"
IMPUTE_TARGETS = ("bmi",)
DURATION = "surgical_duration_min"


def standardize_procedures(raw: DataFrame, cfg: CohortConfig) -> DataFrame:
    """Rename by the ``procedures`` mapping, label joint codes and parse the
    procedure date (non-ISO or impossible dates become NULL)."""
    df = st.rename_columns(raw, cfg.mapping("procedures"))
    vm = cfg.value_map_for(JOINT_SOURCE_COLUMN)
    if vm is not None:
        df = st.map_values(df, vm.source_column, vm.target_column, vm.mapping)
    return st.parse_dates(df, ["procedure_date"])


def standardize_readmissions(raw: DataFrame, cfg: CohortConfig) -> DataFrame:
    """Rename by the ``readmissions`` mapping; values are copied exactly."""
    return st.rename_columns(raw, cfg.mapping("readmissions"))


def standardize_patients(raw: DataFrame, cfg: CohortConfig) -> DataFrame:
    """Rename by the ``patients`` mapping; values are copied exactly."""
    return st.rename_columns(raw, cfg.mapping("patients"))


# Materialized stage tables of this process, by session, input fingerprint
# (paths, sizes and modification times of the six input tables) and stage:
# later jobs of the same session over unchanged inputs read the written table
# instead of rebuilding it.
_STAGE_TABLES: dict[tuple, str] = {}


class CohortRun:
    """All stages of one cohort run over one reading of the feeds."""

    def __init__(self, raw: feeds.RawFeeds, cfg: CohortConfig, materialize: bool = False):
        """``materialize=True`` writes the feature table once to the session's
        checkpoint folder (shared storage) and builds every later stage on
        that copy.  Clean, quarantine, imputation and the summaries each read
        the feature table several times; without the cut every one of them
        would repeat the deduplication, the joins and the fences."""
        check_mappings_against(cfg, {n: df.schema for n, df in raw.by_name().items()})
        self.raw = raw
        self.cfg = cfg
        self.materialize = materialize
        self.source_key = None

    @classmethod
    def from_folder(cls, spark: SparkSession, folder: str, materialize: bool = False) -> "CohortRun":
        """Validate the configuration, check every mapped raw column against
        the feeds' stored schemas, then read the feeds."""
        cfg = load_config(spark, folder)
        check_mappings_against(cfg, feeds.stored_schemas(spark, folder))
        run = cls(feeds.read_feeds(spark, folder), cfg, materialize)
        names = (*feeds.RAW_FEEDS, feeds.COLUMN_MAPPINGS, feeds.VALUE_MAPPINGS, feeds.CONTRACT_RULES)
        run.source_key = (spark.sparkContext.applicationId,
                          storage.fingerprint(spark, [feeds.table_path(folder, n) for n in names]))
        return run

    @classmethod
    def from_standardized(cls, procedures: DataFrame, readmissions: DataFrame, patients: DataFrame,
                          cfg: CohortConfig, materialize: bool = False,
                          latest: DataFrame | None = None) -> "CohortRun":
        """Start from already standardized feeds (for example tables written
        by an earlier step), optionally with a maintained latest-procedure
        table."""
        run = cls.__new__(cls)
        run.raw, run.cfg, run.materialize, run.source_key = None, cfg, materialize, None
        run.__dict__.update(procedures=procedures, readmissions=readmissions, patients=patients)
        if latest is not None:
            run.__dict__["latest"] = latest
        return run

    # -- standardized feeds ---------------------------------------------
    @cached_property
    def procedures(self) -> DataFrame:
        return standardize_procedures(self.raw.procedures, self.cfg)

    @cached_property
    def readmissions(self) -> DataFrame:
        return standardize_readmissions(self.raw.readmissions, self.cfg)

    @cached_property
    def patients(self) -> DataFrame:
        return standardize_patients(self.raw.patients, self.cfg)

    # -- deduplicate ------------------------------------------------------
    @cached_property
    def latest(self) -> DataFrame:
        """Each patient's most recent procedure row (NULL ids form one group)."""
        return st.latest_per_key(self.procedures, ["patient_id"], st.latest_procedure_order())

    # -- join ---------------------------------------------------------------
    @cached_property
    def _joined(self) -> tuple[DataFrame, DataFrame]:
        left = self.latest.drop("loaded_at")
        return jn.harmonize(left, [
            jn.JoinStep(self.patients.drop("loaded_at"), "patient_id", "proc_JOIN_pat", "left"),
            jn.JoinStep(self.readmissions.drop("loaded_at"), "procedure_id",
                        "procpat_JOIN_readmission", "left"),
        ])

    @property
    def ledger(self) -> DataFrame:
        return self._joined[1]

    # -- derive -----------------------------------------------------------
    def stage_table(self, name: str, build, columns) -> DataFrame:
        """``build()`` written once as Parquet and read back; reused by later
        jobs of the session while the inputs are unchanged."""
        key = (self.source_key, name)
        if self.source_key is not None and key in _STAGE_TABLES:
            df = self._read_stage(_STAGE_TABLES[key], columns)
            if df is not None:
                return df
        df, path = materialize_to(build(), name)
        if self.source_key is not None:
            _STAGE_TABLES[key] = path
        return df.select(*columns)

    def _read_stage(self, path: str, columns):
        spark = self.procedures.sparkSession
        if not storage.exists(spark, path):
            return None
        return spark.read.parquet(path).select(*columns)

    @cached_property
    def current(self) -> DataFrame:
        """The newest loaded version of each procedure id (exact text)."""
        newest = st.latest_load_per_key(self.procedures, "procedure_id").select(*PROCEDURE_COLUMNS)
        if not self.materialize:
            return newest
        return self.stage_table("current", lambda: newest, PROCEDURE_COLUMNS)

    @cached_property
    def features(self) -> DataFrame:
        columns = [c for c in FEATURE_COLUMNS if c != OUTLIER_FLAG]
        if not self.materialize:
            return ms.iqr_flag(ms.clinical_metrics(self._joined[0]), DURATION).select(*FEATURE_COLUMNS)
        # The joined table is written once, and so are its fences, a single row.
        # The flag follows from both wherever the features are read.
        joined = self.stage_table("joined", lambda: ms.clinical_metrics(self._joined[0]).select(*columns), columns)
        fences = self.stage_table("fences", lambda: ms.iqr_fences(joined, DURATION), ["lower_fence", "upper_fence"])
        return ms.flag_beyond(joined, fences, DURATION).select(*FEATURE_COLUMNS)

    # -- validate -----------------------------------------------------------
    def split(self, features: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
        f = self.features if features is None else features
        judged = ct.with_validity(f, self.cfg.contract)
        return (judged.where(F.col(ct.VALID)).drop(ct.VALID),
                judged.where(~F.col(ct.VALID)).drop(ct.VALID))

    @cached_property
    def clean(self) -> DataFrame:
        return self.split()[0]

    @cached_property
    def quarantine(self) -> DataFrame:
        return self.split()[1]

    def clean_columns(self, *columns: str) -> DataFrame:
        """``columns`` of the clean rows, for jobs that need no others.

        A materialized run writes just these, once, after the joins.  The
        outlier flag takes extra passes over the joined table, so it is
        computed only where a column or a contract rule asks for it, or where
        the whole feature table has been written before.
        """
        asked = {*columns, *self.cfg.contract.declared_types()}
        ready = "features" in self.__dict__ or (self.source_key, "fences") in _STAGE_TABLES
        if ready or not self.materialize or OUTLIER_FLAG in asked:
            return self.clean.select(*columns)

        def build() -> DataFrame:
            joined = ms.clinical_metrics(self._joined[0])
            return self.split(joined.select(*[c for c in FEATURE_COLUMNS if c != OUTLIER_FLAG]))[0].select(*columns)

        return self.stage_table("-".join(["clean", *columns]), build, columns)

    @cached_property
    def imputed(self) -> DataFrame:
        return im.impute_tiered(self.clean, self.quarantine, IMPUTE_TARGETS, STRATUM, written=self.materialize)

    # -- summarize ---------------------------------------------------------
    @cached_property
    def summary(self) -> DataFrame:
        return sm.stratum_summary(self.clean, STRATUM)

    @cached_property
    def report(self) -> DataFrame:
        return sm.summary_table(self.summary, self.clean)


# ---------------------------------------------------------------------------
# Named jobs over a folder of feeds.  Each takes (spark, folder) and returns a
# lazy DataFrame with the columns its docstring names.
# ---------------------------------------------------------------------------

def _run(spark: SparkSession, folder: str, materialize: bool = True) -> CohortRun:
    return CohortRun.from_folder(spark, folder, materialize)


def output_root(spark: SparkSession, job: str, folder: str) -> str:
    """Where ``job`` keeps its outputs for the feeds of ``folder``."""
    paths = [feeds.table_path(folder, t) for t in (*feeds.RAW_FEEDS, feeds.COLUMN_MAPPINGS,
                                                   feeds.VALUE_MAPPINGS, feeds.CONTRACT_RULES)]
    return f"{work_root(spark)}/cohortkit/{job}/{storage.fingerprint(spark, paths)}"


def _published(spark: SparkSession, folder: str, table: str, df: DataFrame) -> DataFrame:
    """Write ``df`` as a new version of ``table`` and return it read back."""
    return storage.publish_table(df, f"{output_root(spark, 'tables', folder)}/{table}", new_run_id())


def standardize_procedures_job(spark: SparkSession, folder: str) -> DataFrame:
    """The procedure feed renamed, joint codes labelled, dates parsed."""
    return _published(spark, folder, "procedures", _run(spark, folder).procedures.select(*PROCEDURE_COLUMNS))


def standardize_readmissions_job(spark: SparkSession, folder: str) -> DataFrame:
    """The readmission feed renamed; values copied exactly."""
    return _published(spark, folder, "readmissions", _run(spark, folder).readmissions.select(*READMISSION_COLUMNS))


def standardize_patients_job(spark: SparkSession, folder: str) -> DataFrame:
    """The patient baseline feed renamed; values copied exactly."""
    return _published(spark, folder, "patients", _run(spark, folder).patients.select(*PATIENT_COLUMNS))


def latest_procedure_per_patient(spark: SparkSession, folder: str) -> DataFrame:
    """One row per patient: the most recent procedure."""
    return _run(spark, folder).latest.select(*PROCEDURE_COLUMNS)


def dedup_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Procedure rows before and after keeping each patient's latest row."""
    return st.dedup_audit(_run(spark, folder).procedures, "patient_id")


def preview_latest(spark: SparkSession, folder: str) -> DataFrame:
    """First five latest-procedure rows by patient id (NULL last)."""
    return st.preview(_run(spark, folder).latest.select(*PROCEDURE_COLUMNS), ["patient_id"], 5)


def cohort_features(spark: SparkSession, folder: str) -> DataFrame:
    """Latest procedures joined to patients and readmissions, with age, BMI,
    90-day readmission and the duration outlier flag."""
    return _run(spark, folder).features


def cohort_clean(spark: SparkSession, folder: str) -> DataFrame:
    """Feature rows passing every contract rule."""
    return _published(spark, folder, "clean", _run(spark, folder).clean)


def cohort_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Feature rows failing at least one contract rule."""
    return _published(spark, folder, "quarantine", _run(spark, folder).quarantine)


def cohort_imputed(spark: SparkSession, folder: str) -> DataFrame:
    """Quarantined rows with missing or sentinel BMI filled from clean medians."""
    return _published(spark, folder, "imputed", _run(spark, folder).imputed)


def cohort_ledger(spark: SparkSession, folder: str) -> DataFrame:
    """Audit rows of the two cohort joins."""
    return _published(spark, folder, "ledger", _run(spark, folder).ledger)


def stratum_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Ten statistics of the clean cohort per joint type."""
    return sm.stratum_summary(_run(spark, folder).clean_columns(STRATUM, *MEASURES), STRATUM)


def flagship_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Count, age, BMI, duration and readmission rate per joint type over
    valid latest procedures (the summary without quartiles)."""
    return sm.stratum_summary(_run(spark, folder).clean_columns(STRATUM, *MEASURES), STRATUM, with_quartiles=False)


def cohort_report(spark: SparkSession, folder: str) -> DataFrame:
    """The formatted descriptive table of the clean cohort."""
    clean = _run(spark, folder).clean_columns(STRATUM, *MEASURES)
    return _published(spark, folder, "report", sm.summary_table(sm.stratum_summary(clean, STRATUM), clean))


def cohort_share(spark: SparkSession, folder: str) -> DataFrame:
    """Each joint type's count and share of the clean cohort."""
    return sm.cohort_share(_run(spark, folder).clean_columns(STRATUM), STRATUM)


def validation_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Rows passing and failing the contract."""
    run = _run(spark, folder)
    return ct.validation_counts(run.features, run.cfg.contract)


def rule_failures(spark: SparkSession, folder: str) -> DataFrame:
    """Rows failing each contract check, one row per check."""
    run = _run(spark, folder)
    return ct.rule_failures(run.features, run.cfg.contract)


def quarantine_reasons(spark: SparkSession, folder: str) -> DataFrame:
    """The checks each quarantined row fails."""
    run = _run(spark, folder)
    return _published(spark, folder, "reasons", ct.quarantine_reasons(run.features, run.cfg.contract))


def stratum_medians(spark: SparkSession, folder: str) -> DataFrame:
    """Clean-row BMI medians per joint type, as used for imputation."""
    return im.stratum_medians(_run(spark, folder).clean_columns(STRATUM, "bmi"), "bmi", STRATUM)


def global_median(spark: SparkSession, folder: str) -> DataFrame:
    """Clean-row BMI median over the whole cohort."""
    return im.global_median(_run(spark, folder).clean_columns("bmi"), "bmi")


def duration_outliers(spark: SparkSession, folder: str) -> DataFrame:
    """Feature rows flagged as duration outliers, with value and flag."""
    return ms.outlier_rows(_run(spark, folder).features, DURATION)


def duration_fences(spark: SparkSession, folder: str) -> DataFrame:
    """Table-wide IQR fences of duration over all standardized procedure rows."""
    out = ms.fence_counts(_run(spark, folder).procedures, DURATION)
    return out.select("n_values", "q1", "q3", "lower_fence", "upper_fence",
                      F.coalesce("n_below", F.lit(0)).cast("long").alias("n_below"),
                      F.coalesce("n_above", F.lit(0)).cast("long").alias("n_above"))


def conform_features(spark: SparkSession, folder: str) -> DataFrame:
    """The feature table cast to the contract's declared types."""
    run = _run(spark, folder)
    return st.conform_schema(run.features, run.cfg.contract)


def join_type_ledger(spark: SparkSession, folder: str) -> DataFrame:
    """Ledger of the latest-procedure to patient join for six join types."""
    run = _run(spark, folder)
    return jn.join_type_ledger(run.latest, run.patients, "patient_id")


def procedures_without_patient(spark: SparkSession, folder: str) -> DataFrame:
    """Latest procedures whose patient has no baseline record."""
    run = _run(spark, folder)
    return jn.join_unmatched(run.latest, run.patients, "patient_id").select(*PROCEDURE_COLUMNS)


def split_report(df: DataFrame, contract, planted: Column, column: str = "bmi",
                 sentinel: float = im.SENTINEL) -> DataFrame:
    """One row describing how a table splits under the contract: rows where
    ``planted`` holds, valid and invalid rows, and invalid rows whose
    ``column`` imputation would fill (NULL or the sentinel)."""
    v = ct.all_rules_pass(contract)
    fillable = F.col(column).isNull() | (F.col(column) == F.lit(sentinel))
    return df.agg(
        F.count_if(F.coalesce(planted, F.lit(False))).alias("n_overridden"),
        F.count_if(v).alias("n_valid"),
        F.count_if(~v).alias("n_invalid"),
        F.count_if(~v & fillable).alias("n_imputed"))


def readmit_label_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Clean rows by joint type and readable readmission label."""
    clean = _run(spark, folder).clean_columns(STRATUM, "readmit_90day")
    labelled = st.label_outcome(clean, "readmit_90day", "readmit_label")
    return labelled.groupBy(STRATUM, "readmit_label").agg(F.count(F.lit(1)).alias("n_rows"))


def bmi_box_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Box-plot numbers of BMI by joint type and readmission label."""
    clean = _run(spark, folder).clean_columns(STRATUM, "readmit_90day", "bmi")
    labelled = st.label_outcome(clean, "readmit_90day", "readmit_label")
    return sm.box_stats(labelled, "bmi", [STRATUM, "readmit_label"])


def bmi_box_fliers(spark: SparkSession, folder: str) -> DataFrame:
    """The single BMI values beyond the whiskers of ``bmi_box_stats``."""
    labelled = st.label_outcome(_run(spark, folder).clean, "readmit_90day", "readmit_label")
    return sm.box_fliers(labelled.select(STRATUM, "readmit_label", "procedure_id", "bmi"), "bmi",
                         [STRATUM, "readmit_label"])


def age_duration_points(spark: SparkSession, folder: str) -> DataFrame:
    """Every clean row with both an age and a duration, as points of a scatter plot."""
    known = finite("age_at_procedure").isNotNull() & finite(DURATION).isNotNull()
    return _run(spark, folder).clean.where(known).select("procedure_id", STRATUM, "age_at_procedure", DURATION)


def age_duration_density(spark: SparkSession, folder: str) -> DataFrame:
    """Clean rows per 5-year by 10-minute cell of age and duration."""
    clean = _run(spark, folder).clean_columns(STRATUM, "age_at_procedure", DURATION)
    return sm.density_grid(clean, "age_at_procedure", DURATION, 5.0, 10.0,
                           by=[STRATUM], x_name="age_bin", y_name="duration_bin")


def hospital_cohort_summary(spark: SparkSession, folder: str) -> DataFrame:
    """The ten cohort statistics per hospital."""
    return sm.stratum_summary(_run(spark, folder).clean_columns("hospital_id", *MEASURES), "hospital_id")
