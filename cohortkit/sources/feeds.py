"""Declared schemas of the registry tables and readers that enforce them.

Feeds are read with their declared schema rather than an inferred one, so a
changed upstream type fails at the scan instead of silently changing results.
Only the columns a plan uses are read: Catalyst prunes the parquet
``ReadSchema`` and pushes filters into the scan.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

PROCEDURES = "src_procedures"
READMISSIONS = "src_readmissions"
PATIENTS = "src_patients"
COLUMN_MAPPINGS = "column_mappings"
VALUE_MAPPINGS = "value_mappings"
CONTRACT_RULES = "contract_rules"

RAW_FEEDS = (PROCEDURES, READMISSIONS, PATIENTS)

# Which raw feed each mapping ``source`` names.
SOURCE_OF_FEED = {
    PROCEDURES: "procedures",
    READMISSIONS: "readmissions",
    PATIENTS: "patients",
}
FEED_OF_SOURCE = {v: k for k, v in SOURCE_OF_FEED.items()}

SCHEMAS: dict[str, T.StructType] = {
    PROCEDURES: T.StructType([
        T.StructField("raw_proc_id", T.StringType()),
        T.StructField("raw_pt_id", T.StringType()),
        T.StructField("hosp_code", T.StringType()),
        T.StructField("surg_dt", T.StringType()),
        T.StructField("joint_cd", T.LongType()),
        T.StructField("surg_time_min", T.DoubleType()),
        T.StructField("loaded_at", T.TimestampType()),
    ]),
    READMISSIONS: T.StructType([
        T.StructField("case_ref_id", T.StringType()),
        T.StructField("re_dt", T.StringType()),
        T.StructField("diag_cd", T.StringType()),
        T.StructField("loaded_at", T.TimestampType()),
    ]),
    PATIENTS: T.StructType([
        T.StructField("pt_ref_id", T.StringType()),
        T.StructField("dob", T.StringType()),
        T.StructField("ht_in", T.DoubleType()),
        T.StructField("wt_lbs", T.DoubleType()),
        T.StructField("loaded_at", T.TimestampType()),
    ]),
    COLUMN_MAPPINGS: T.StructType([
        T.StructField("source", T.StringType()),
        T.StructField("raw_name", T.StringType()),
        T.StructField("standard_name", T.StringType()),
    ]),
    VALUE_MAPPINGS: T.StructType([
        T.StructField("source_column", T.StringType()),
        T.StructField("target_column", T.StringType()),
        T.StructField("code", T.StringType()),
        T.StructField("label", T.StringType()),
    ]),
    CONTRACT_RULES: T.StructType([
        T.StructField("column_name", T.StringType()),
        T.StructField("dtype", T.StringType()),
        T.StructField("nullable", T.BooleanType()),
        T.StructField("check_name", T.StringType()),
        T.StructField("range_min", T.DoubleType()),
        T.StructField("range_max", T.DoubleType()),
        T.StructField("allowed", T.ArrayType(T.StringType())),
        T.StructField("pattern", T.StringType()),
    ]),
}


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


class SchemaMismatch(ValueError):
    """A table's files lack a declared column or store it with another type."""


def read_table(spark: SparkSession, folder: str, name: str, check: bool = True) -> DataFrame:
    """Read one registry table from ``folder`` with its declared schema.

    Reading with a declared schema would silently turn a column missing from
    the files into NULLs, so the stored schema (file metadata only) is checked
    first: every declared column must exist with the declared type."""
    path = table_path(folder, name)
    declared = SCHEMAS[name]
    if check:
        stored = {f.name: f.dataType for f in spark.read.parquet(path).schema.fields}
        missing = [f.name for f in declared.fields if f.name not in stored]
        wrong = [f"{f.name}: {stored[f.name].simpleString()}" for f in declared.fields
                 if f.name in stored and stored[f.name] != f.dataType]
        if missing or wrong:
            raise SchemaMismatch(f"{path}: missing {missing}, mistyped {wrong}")
    return spark.read.schema(declared).parquet(path)


def read_schema_only(spark: SparkSession, folder: str, name: str) -> T.StructType:
    """The schema stored in the table's files, read from metadata only."""
    return spark.read.parquet(table_path(folder, name)).schema


def stored_schemas(spark: SparkSession, folder: str) -> dict[str, T.StructType]:
    """Stored schemas of the three raw feeds."""
    return {name: read_schema_only(spark, folder, name) for name in RAW_FEEDS}


@dataclass(frozen=True)
class RawFeeds:
    """The three raw feeds of one registry extract."""

    procedures: DataFrame
    readmissions: DataFrame
    patients: DataFrame

    def by_name(self) -> dict[str, DataFrame]:
        return {PROCEDURES: self.procedures, READMISSIONS: self.readmissions,
                PATIENTS: self.patients}


def read_feeds(spark: SparkSession, folder: str) -> RawFeeds:
    """Load the raw feeds of ``folder`` with their declared schemas."""
    return RawFeeds(
        procedures=read_table(spark, folder, PROCEDURES),
        readmissions=read_table(spark, folder, READMISSIONS),
        patients=read_table(spark, folder, PATIENTS),
    )


def load_sources(tables: dict[str, DataFrame], mappings: dict[str, dict[str, str]]
                 ) -> dict[str, tuple[DataFrame, dict[str, str]]]:
    """Pair each named table with its column mapping (an empty one if none)."""
    return {name: (df, dict(mappings.get(name, {}))) for name, df in tables.items()}
