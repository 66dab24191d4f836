"""Data-contract validation: named rule columns, one validity column, two outputs.

Each rule is a boolean ``Column`` that is never NULL:

* ``not_null``  - applies to every column declared ``nullable: false``;
* ``range``     - ``min <= value <= max`` (NaN fails);
* ``isin``      - the value's text equals one of the allowed texts;
* ``regex``     - Java regex ``find`` on the text (anchors only where written).

Value checks pass on NULL, so only ``not_null`` rejects a NULL and every row
lands in exactly one of the clean and quarantine outputs.  Validity is one
projection over the input; the split is two filters over it, which Catalyst
fuses into the scan pipeline.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortkit.config import Contract, Rule

VALID = "__valid"


@dataclass(frozen=True)
class NamedCheck:
    column_name: str
    check: str
    passes: Column

    @property
    def label(self) -> str:
        return f"{self.column_name}:{self.check}"


def check_range(c: Column, lo: float | None, hi: float | None) -> Column:
    """Inclusive bounds; a missing bound leaves that side open; NaN fails."""
    x = c.cast("double")
    ok = ~F.isnan(x)
    if lo is not None:
        ok = ok & (x >= F.lit(float(lo)))
    if hi is not None:
        ok = ok & (x <= F.lit(float(hi)))
    return c.isNull() | ok


def check_isin(c: Column, allowed) -> Column:
    """NULL elements of ``allowed`` allow nothing more: a NULL value passes anyway."""
    return c.isNull() | c.cast("string").isin([a for a in allowed if a is not None])


def check_regex(c: Column, pattern: str) -> Column:
    return c.isNull() | c.cast("string").rlike(pattern)


def check_not_null(c: Column) -> Column:
    return c.isNotNull()


def value_check(rule: Rule) -> NamedCheck | None:
    c = F.col(rule.column_name)
    if rule.check_name is None:
        return None
    if rule.check_name == "range":
        passes = check_range(c, rule.range_min, rule.range_max)
    elif rule.check_name == "isin":
        passes = check_isin(c, rule.allowed)
    elif rule.check_name == "regex":
        passes = check_regex(c, rule.pattern)
    else:
        raise ValueError(f"unknown check {rule.check_name!r}")
    return NamedCheck(rule.column_name, rule.check_name, passes)


def named_checks(contract: Contract) -> list[NamedCheck]:
    """Every check of the contract: value checks in rule order, then one
    ``not_null`` per non-nullable column."""
    contract.validate()
    checks = [vc for vc in (value_check(r) for r in contract.rules) if vc is not None]
    checks += [NamedCheck(c, "not_null", check_not_null(F.col(c))) for c in contract.not_null_columns()]
    return checks


def all_rules_pass(contract: Contract) -> Column:
    """AND of every check; true for a contract without rules."""
    out = F.lit(True)
    for ch in named_checks(contract):
        out = out & ch.passes
    return out


def with_validity(df: DataFrame, contract: Contract, name: str = VALID) -> DataFrame:
    missing = sorted({r.column_name for r in contract.rules} - set(df.columns))
    if missing:
        raise ValueError(f"contract names columns the table lacks: {missing}")
    return df.withColumn(name, all_rules_pass(contract))


def validate_clean(df: DataFrame, contract: Contract) -> DataFrame:
    """Rows passing every rule, unchanged."""
    return with_validity(df, contract).where(F.col(VALID)).drop(VALID)


def validate_quarantine(df: DataFrame, contract: Contract) -> DataFrame:
    """Rows failing at least one rule, unchanged and without a reason column."""
    return with_validity(df, contract).where(~F.col(VALID)).drop(VALID)


def validation_counts(df: DataFrame, contract: Contract) -> DataFrame:
    """One row: ``n_valid`` and ``n_invalid``."""
    v = all_rules_pass(contract)
    return df.agg(F.count_if(v).alias("n_valid"), F.count_if(~v).alias("n_invalid"))


def rule_failures(df: DataFrame, contract: Contract) -> DataFrame:
    """Per check, the rows failing it alone, in one pass over ``df``."""
    checks = named_checks(contract)
    aggs = [F.count(F.lit(1)).alias("n_rows")]
    aggs += [F.count_if(~ch.passes).alias(f"f{i}") for i, ch in enumerate(checks)]
    one = df.agg(*aggs)
    stacked = F.explode(F.array(*[
        F.struct(F.lit(ch.column_name).alias("column_name"), F.lit(ch.check).alias("check"),
                 F.col(f"f{i}").alias("n_failed")) for i, ch in enumerate(checks)]))
    return (one.select("n_rows", stacked.alias("s"))
            .select("s.column_name", "s.check", F.col("s.n_failed").cast("long").alias("n_failed"),
                    F.col("n_rows").cast("long").alias("n_rows")))


def failed_checks(contract: Contract) -> Column:
    """Sorted list of ``column:check`` labels a row fails (empty if none)."""
    checks = sorted(named_checks(contract), key=lambda ch: ch.label)
    labels = F.array(*[F.when(~ch.passes, F.lit(ch.label)) for ch in checks])
    return F.array_sort(F.array_distinct(F.filter(labels, lambda x: x.isNotNull())))


def quarantine_reasons(df: DataFrame, contract: Contract,
                       keep: tuple[str, ...] = ("procedure_id", "patient_id", "joint_type")) -> DataFrame:
    """For each failing row, the checks it fails and how many."""
    failed = failed_checks(contract)
    return (df.select(*keep, failed.alias("failed"))
            .where(F.size("failed") > 0)
            .withColumn("n_failed", F.size("failed").cast("int")))
