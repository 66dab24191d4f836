"""Configuration of a cohort run: column mappings, value mappings and the
data contract.

Configuration lives in three small tables next to the feeds.  They are read
once on the driver (they describe the plan, they are not data), with a hard
row bound so a mistaken table can never pull real data to the driver, and
validated before any feed row is read.  Value mappings beyond that bound stay
a table, which the jobs join.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cohortkit.sources import feeds

# Configuration tables are tiny by design; anything larger is a mistake.
MAX_CONFIG_ROWS = 10_000

# Contract type names and the Spark type each declares.
DTYPES: dict[str, T.DataType] = {
    "String": T.StringType(),
    "Float64": T.DoubleType(),
    "Int64": T.LongType(),
    "Date": T.DateType(),
    "Boolean": T.BooleanType(),
}

CHECKS = ("range", "isin", "regex")


class ConfigError(ValueError):
    """The configuration tables are inconsistent or name unknown things."""


@dataclass(frozen=True)
class ValueMap:
    """Replace codes of ``source_column`` by labels into ``target_column``.
    A large mapping has a ``table`` of ``code`` and ``label`` instead of labels."""

    source_column: str
    target_column: str
    labels: tuple[tuple[str, str], ...]
    table: DataFrame | None = None

    @property
    def mapping(self) -> dict[str, str] | DataFrame:
        return self.as_dict() if self.table is None else self.table

    def as_dict(self) -> dict[str, str]:
        return dict(self.labels)


@dataclass(frozen=True)
class Rule:
    """One contract row: a declared type, nullability and an optional check.

    A missing bound leaves a ``range`` check open on that side."""

    column_name: str
    dtype: str
    nullable: bool
    check_name: str | None = None
    range_min: float | None = None
    range_max: float | None = None
    allowed: tuple[str, ...] | None = None
    pattern: str | None = None

    def validate(self) -> None:
        if self.dtype not in DTYPES:
            raise ConfigError(f"unknown contract type {self.dtype!r} for {self.column_name}")
        if self.check_name is None:
            return
        if self.check_name not in CHECKS:
            raise ConfigError(f"unknown check {self.check_name!r} for {self.column_name}")
        if self.check_name == "isin" and self.allowed is None:
            raise ConfigError(f"isin check on {self.column_name} needs allowed values")
        if self.check_name == "regex" and not self.pattern:
            raise ConfigError(f"regex check on {self.column_name} needs a pattern")


@dataclass(frozen=True)
class Contract:
    """The data contract: an ordered tuple of rules."""

    rules: tuple[Rule, ...] = ()

    def validate(self) -> "Contract":
        for rule in self.rules:
            rule.validate()
        return self

    def declared_types(self) -> dict[str, T.DataType]:
        """Column name to declared Spark type (the last rule of a column wins)."""
        return {r.column_name: DTYPES[r.dtype] for r in self.rules}

    def not_null_columns(self) -> tuple[str, ...]:
        seen: list[str] = []
        for r in self.rules:
            if not r.nullable and r.column_name not in seen:
                seen.append(r.column_name)
        return tuple(seen)

    def restricted_to(self, columns) -> "Contract":
        keep = set(columns)
        return Contract(tuple(r for r in self.rules if r.column_name in keep))


@dataclass(frozen=True)
class CohortConfig:
    """Everything a cohort run needs besides the feeds themselves."""

    column_mappings: dict[str, dict[str, str]] = field(default_factory=dict)
    value_maps: tuple[ValueMap, ...] = ()
    contract: Contract = Contract()

    def mapping(self, source: str) -> dict[str, str]:
        return dict(self.column_mappings.get(source, {}))

    def value_map_for(self, source_column: str) -> ValueMap | None:
        for vm in self.value_maps:
            if vm.source_column == source_column:
                return vm
        return None

    @staticmethod
    def from_dict(d: dict) -> "CohortConfig":
        """Build from a plain dict with ``column_mappings``, ``value_mappings``
        and ``columns`` sections (the layout of a YAML configuration)."""
        mappings = {src: {str(k): str(v) for k, v in m.items()}
                    for src, m in d.get("column_mappings", {}).items()}
        vmaps = []
        for src_col, spec in d.get("value_mappings", {}).items():
            target = spec.get("target", src_col.removesuffix("_raw")) if isinstance(spec, dict) else src_col.removesuffix("_raw")
            labels = spec.get("labels", spec) if isinstance(spec, dict) else spec
            vmaps.append(ValueMap(src_col, target,
                                  tuple((str(k), str(v)) for k, v in labels.items() if k != "target")))
        rules = []
        for col_name, spec in d.get("columns", {}).items():
            checks = spec.get("checks") or {}
            base = dict(column_name=col_name, dtype=spec.get("dtype", "String"),
                        nullable=bool(spec.get("nullable", False)))
            if not checks:
                rules.append(Rule(**base))
            for name, arg in checks.items():
                if name == "range":
                    rules.append(Rule(**base, check_name="range",
                                      range_min=float(arg["min"]), range_max=float(arg["max"])))
                elif name == "isin":
                    rules.append(Rule(**base, check_name="isin",
                                      allowed=tuple(str(a) for a in arg)))
                elif name == "regex":
                    rules.append(Rule(**base, check_name="regex", pattern=str(arg)))
                else:
                    rules.append(Rule(**base, check_name=str(name)))
        cfg = CohortConfig(mappings, tuple(vmaps), Contract(tuple(rules)))
        cfg.contract.validate()
        return cfg


def _bounded_rows(df: DataFrame, what: str) -> list:
    rows = df.limit(MAX_CONFIG_ROWS + 1).collect()
    if len(rows) > MAX_CONFIG_ROWS:
        raise ConfigError(f"{what} has more than {MAX_CONFIG_ROWS} rows; not a configuration table")
    return rows


def _value_maps(value_mappings: DataFrame) -> tuple[ValueMap, ...]:
    """One map per source and target column; of several labels for a code the
    largest counts."""
    labels = (value_mappings.where("code is not null").groupBy("source_column", "target_column", "code")
              .agg(F.max("label").alias("label")))
    rows = labels.limit(MAX_CONFIG_ROWS + 1).collect()
    if len(rows) > MAX_CONFIG_ROWS:
        columns = _bounded_rows(labels.select("source_column", "target_column").distinct(), "mapped columns")
        return tuple(ValueMap(s, t, (), labels.where((F.col("source_column") == s) & (F.col("target_column") == t))
                              .select("code", "label")) for s, t in sorted(columns))
    by_source: dict[tuple[str, str], dict[str, str]] = {}
    for r in rows:
        by_source.setdefault((r["source_column"], r["target_column"]), {})[r["code"]] = r["label"]
    return tuple(ValueMap(s, t, tuple(sorted(found.items()))) for (s, t), found in sorted(by_source.items()))


def config_from_tables(column_mappings: DataFrame, value_mappings: DataFrame,
                       contract_rules: DataFrame) -> CohortConfig:
    """Read and validate the three configuration tables."""
    mappings: dict[str, dict[str, str]] = {}
    for r in _bounded_rows(column_mappings, "column_mappings"):
        m = mappings.setdefault(r["source"], {})
        if r["raw_name"] in m and m[r["raw_name"]] != r["standard_name"]:
            raise ConfigError(f"{r['source']}.{r['raw_name']} is mapped twice")
        m[r["raw_name"]] = r["standard_name"]
    for src, m in mappings.items():
        targets = list(m.values())
        if len(set(targets)) != len(targets):
            raise ConfigError(f"two columns of {src} map to the same standard name")

    vmaps = _value_maps(value_mappings)

    rules = []
    for r in _bounded_rows(contract_rules, "contract_rules"):
        rules.append(Rule(
            column_name=r["column_name"], dtype=r["dtype"], nullable=bool(r["nullable"]),
            check_name=r["check_name"], range_min=r["range_min"], range_max=r["range_max"],
            allowed=tuple(r["allowed"]) if r["allowed"] is not None else None,
            pattern=r["pattern"]))
    # Keep a stable rule order regardless of file layout.
    rules.sort(key=lambda x: (x.column_name, x.check_name or ""))
    contract = Contract(tuple(rules)).validate()
    return CohortConfig(mappings, vmaps, contract)


_LOADED: dict[tuple[str, str, str], CohortConfig] = {}


def load_config(spark: SparkSession, folder: str) -> CohortConfig:
    """Read the configuration tables of ``folder`` and validate them.

    The validated configuration is kept per session and keyed by the
    tables' file metadata (size and modification time), so jobs of one
    session read it once and a changed table is read again."""
    from cohortkit.sources import storage
    names = (feeds.COLUMN_MAPPINGS, feeds.VALUE_MAPPINGS, feeds.CONTRACT_RULES)
    key = (spark.sparkContext.applicationId, folder,
           storage.fingerprint(spark, [feeds.table_path(folder, n) for n in names]))
    if key not in _LOADED:
        _LOADED[key] = config_from_tables(*[feeds.read_table(spark, folder, n) for n in names])
    return _LOADED[key]


def check_mappings_against(cfg: CohortConfig, schemas: dict[str, T.StructType]) -> None:
    """Fail if a mapping names a raw column its feed does not have."""
    for source, mapping in cfg.column_mappings.items():
        feed = feeds.FEED_OF_SOURCE.get(source)
        if feed is None or feed not in schemas:
            continue
        names = set(schemas[feed].fieldNames())
        missing = [raw for raw in mapping if raw not in names]
        if missing:
            raise ConfigError(f"mapping of {source} names missing raw columns {missing}")
