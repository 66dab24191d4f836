"""Standardization: rename columns, label codes, parse dates, keep the latest
row per key.

Every operator is a plain ``DataFrame -> DataFrame`` function usable with
``DataFrame.transform``; none triggers a job.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cohortkit.functions.columns import strict_date
from cohortkit.functions.frames import lookup_join


def rename_columns(df: DataFrame, mapping: Mapping[str, str]) -> DataFrame:
    """Rename columns by ``mapping`` all at once; other columns and the column
    order are kept.  Swaps work (``{a: b, b: a}``), and a mapping that names a
    missing column is an error rather than being ignored."""
    missing = [c for c in mapping if c not in df.columns]
    if missing:
        raise ValueError(f"cannot rename missing columns {missing}; table has {df.columns}")
    return df.select(*[F.col(f"`{c}`").alias(mapping.get(c, c)) for c in df.columns])


def map_values(df: DataFrame, source_col: str, target_col: str,
               mapping: Mapping[str, str] | DataFrame) -> DataFrame:
    """Replace codes of ``source_col`` by their labels into ``target_col``.

    Codes are compared as text (an integer code by its decimal text).  Unmapped
    codes pass through as text, NULL stays NULL.  The target takes the source
    column's position and the source column is dropped; if both names are
    equal the column is relabelled in place.  A large mapping may be a table
    with one ``label`` per ``code``.
    """
    columns = df.columns
    code = F.col(source_col).cast("string")
    if isinstance(mapping, DataFrame):
        lookup = mapping.select(F.col("code").alias("__code"), F.col("label").alias("__label"))
        df = lookup_join(df.withColumn("__code", code), lookup, ["__code"])
        labelled = F.coalesce("__label", "__code")
    elif mapping:
        lookup = F.create_map(*[F.lit(x) for kv in sorted(mapping.items()) for x in kv])
        labelled = F.coalesce(F.try_element_at(lookup, code), code)
    else:
        labelled = code
    cols = []
    for c in columns:
        if c == source_col:
            cols.append(labelled.alias(target_col))
        elif c == target_col:
            continue
        else:
            cols.append(F.col(c))
    return df.select(*cols)


def parse_dates(df: DataFrame, columns: Sequence[str], fmt: str = "yyyy-MM-dd",
                strict: bool = False) -> DataFrame:
    """Parse text columns to dates in place.

    By default text that is not exactly ``fmt`` naming a real day becomes
    NULL.  With ``strict=True`` such text fails the job instead.  Date columns
    are kept and timestamps are truncated to their date.
    """
    out = df
    types = dict(df.dtypes)
    for c in columns:
        t = types[c]
        if t == "date":
            continue
        if t.startswith("timestamp"):
            out = out.withColumn(c, F.to_date(F.col(c)))
            continue
        parsed = strict_date(F.col(c), fmt)
        if strict:
            parsed = F.when(F.col(c).isNull() | parsed.isNotNull(), parsed).otherwise(
                F.raise_error(F.concat(F.lit(f"unparseable date in {c}: "), F.col(c))).cast("date"))
        out = out.withColumn(c, parsed)
    return out


def override_where(df: DataFrame, column: str, predicate: Column, value) -> DataFrame:
    """Set ``column`` to the constant ``value`` where ``predicate`` holds."""
    dtype = dict(df.dtypes)[column]
    return df.withColumn(column, F.when(predicate, F.lit(value).cast(dtype)).otherwise(F.col(column)))


# Display labels of the 0/1 readmission outcome.
READMIT_LABELS = {0: "No Readmission", 1: "90-Day Readmit"}


def label_outcome(df: DataFrame, source_col: str, target_col: str,
                  labels: Mapping[int, str] = READMIT_LABELS) -> DataFrame:
    """Add a display label; values without a label become NULL and the source
    column stays."""
    lookup = F.create_map(*[F.lit(x) for kv in sorted(labels.items()) for x in kv])
    return df.withColumn(target_col, F.try_element_at(lookup, F.col(source_col).cast("int")))


def latest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """Keep one whole row per key: the first by ``order``.

    NULL keys form one group.  The plan is ``row_number() == 1``, which Spark
    executes as a partial top-1 before the shuffle and a final top-1 after
    it, so a key holding a large share of rows is reduced on the map side and
    never moves whole.
    """
    w = Window.partitionBy(*[F.col(k) for k in keys]).orderBy(*order)
    return (df.withColumn("__rank", F.row_number().over(w))
            .where(F.col("__rank") == 1)
            .drop("__rank"))


def latest_procedure_order() -> list[Column]:
    """Most recent procedure first: latest date (an undated row ranks last),
    then the greater procedure id, then the later load."""
    return [F.col("procedure_date").desc_nulls_last(), F.col("procedure_id").desc_nulls_last(),
            F.col("loaded_at").desc_nulls_last()]


def latest_load_per_key(df: DataFrame, key: str, loaded_at: str = "loaded_at") -> DataFrame:
    """The newest load of each key (exact text; NULL keys form one group).
    Rows equal in key and load instant are copies, so any of them will do."""
    return latest_per_key(df, [key], [F.col(loaded_at).desc_nulls_last()])


def dedup_audit(before: DataFrame, key: str) -> DataFrame:
    """Rows before deduplication, distinct keys after it (NULL counting as one
    key) and the difference, as one row."""
    per_key = before.groupBy(key).agg(F.count(F.lit(1)).alias("n"))
    return (per_key.agg(F.coalesce(F.sum("n"), F.lit(0)).cast("long").alias("rows_before"),
                        F.count(F.lit(1)).alias("rows_after"))
            .withColumn("rows_removed", F.col("rows_before") - F.col("rows_after")))


def preview(df: DataFrame, keys: Sequence[str], n: int = 5) -> DataFrame:
    """First ``n`` rows by ``keys`` ascending (NULL last): a repeatable peek.
    Spark plans this as a top-k, so only ``n`` rows per partition move."""
    return df.orderBy(*[F.col(k).asc_nulls_last() for k in keys]).limit(n)


def cast_to_schema(df: DataFrame, types: Mapping[str, T.DataType], lenient: bool = True) -> DataFrame:
    """Cast the named columns to their types in one projection; other columns
    keep theirs.  Lenient casts give NULL for a value that cannot be cast."""
    cols = []
    for c in df.columns:
        if c in types:
            cast = F.col(c).try_cast(types[c]) if lenient else F.col(c).cast(types[c])
            cols.append(cast.alias(c))
        else:
            cols.append(F.col(c))
    return df.select(*cols)


def conform_schema(df: DataFrame, contract) -> DataFrame:
    """Cast the columns a data contract declares to their declared types
    (a value that cannot be cast becomes NULL); other columns are kept."""
    return cast_to_schema(df, contract.declared_types(), lenient=True)
