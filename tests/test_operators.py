"""Operators checked against brute-force Python on small tables the tests
build, including NULLs, NaNs, repeated rows and repeated keys.  All ids,
dates and measures in these tables are made up for the tests."""

from __future__ import annotations

import datetime as dt
import math
import os
import random

import pytest
from pyspark.sql import functions as F

from cohortkit.config import CohortConfig, ConfigError, Contract, Rule
from cohortkit.functions.columns import round_half_even, strict_date
from cohortkit.functions.frames import salted_lookup_join
from cohortkit.functions.quantiles import exact_quantiles
from cohortkit.functions.sequences import with_previous, with_running_agg
from cohortkit.operators import contract as ct
from cohortkit.operators import impute as im
from cohortkit.operators import joins as jn
from cohortkit.operators import measures as ms
from cohortkit.operators import standardize as st
from cohortkit.operators import summaries as sm
from cohortkit.plans.analytics import top_by_count


# -- brute-force references ---------------------------------------------------

def nearest(values, q):
    v = sorted(values)
    return v[math.floor((len(v) - 1) * q + 0.5)] if v else None


def linear(values, q):
    v = sorted(values)
    if not v:
        return None
    pos = (len(v) - 1) * q
    lo, hi = math.floor(pos), math.ceil(pos)
    return v[lo] + (v[hi] - v[lo]) * (pos - lo)


def median(values):
    v = sorted(values)
    if not v:
        return None
    n = len(v)
    return v[n // 2] if n % 2 else (v[n // 2 - 1] + v[n // 2]) / 2


# -- quantiles ----------------------------------------------------------------

@pytest.mark.parametrize("accuracy", [10_000, 20])
def test_exact_quantiles_match_sorted_lists(spark, accuracy):
    rng = random.Random(3)
    rows = []
    for g in range(1, 13):                      # groups of 1 to 12 values
        for _ in range(g):
            rows.append((f"g{g}", float(rng.randint(0, 20))))
    for _ in range(400):                        # one hot group, many ties
        rows.append(("hot", float(rng.choice([5, 5, 5, 7, 9, rng.random()]))))
    rows += [("g3", None), ("g3", float("nan")), (None, 1.0), (None, 3.0), ("empty", None)]
    df = spark.createDataFrame(rows, "g string, x double")
    specs = [("q25", 0.25, "nearest"), ("q75", 0.75, "nearest"), ("l25", 0.25, "linear"),
             ("l90", 0.9, "linear"), ("med", 0.5, "median")]
    got = {r["g"]: r for r in exact_quantiles(df, "x", by=["g"], specs=specs,
                                              accuracy=accuracy).collect()}
    groups = {}
    for g, x in rows:
        groups.setdefault(g, [])
        if x is not None and not math.isnan(x):
            groups[g].append(x)
    assert set(got) == set(groups)
    for g, vals in groups.items():
        r = got[g]
        assert r["n_values"] == len(vals)
        for name, want in [("q25", nearest(vals, 0.25)), ("q75", nearest(vals, 0.75)),
                           ("l25", linear(vals, 0.25)), ("l90", linear(vals, 0.9)),
                           ("med", median(vals))]:
            if want is None:
                assert r[name] is None
            else:
                assert r[name] == pytest.approx(want, rel=1e-12), (g, name)


def test_quartile_conventions_on_one_to_four(spark):
    df = spark.createDataFrame([(float(v),) for v in (1, 2, 3, 4)], "x double")
    r = exact_quantiles(df, "x", specs=[("n1", 0.25, "nearest"), ("n3", 0.75, "nearest"),
                                        ("l1", 0.25, "linear"), ("l3", 0.75, "linear"),
                                        ("m", 0.5, "median")]).first()
    assert (r["n1"], r["n3"], r["l1"], r["l3"], r["m"]) == (2.0, 3.0, 1.75, 3.25, 2.5)


def test_iqr_flag_fences_and_nulls(spark):
    df = spark.createDataFrame([(float(v),) for v in (1, 2, 3, 4, 7)] + [(None,)], "x double")
    flags = [r["x_outlier_iqr"] for r in ms.iqr_flag(df, "x").orderBy("x").collect()]
    assert flags == [None, False, False, False, False, False]
    df8 = spark.createDataFrame([(float(v),) for v in (1, 2, 3, 4, 8)], "x double")
    assert [r["x_outlier_iqr"] for r in ms.iqr_flag(df8, "x").orderBy("x").collect()][-1] is True


# -- sequences ----------------------------------------------------------------

def test_previous_and_running_max_span_range_partitions(spark):
    rng = random.Random(5)
    rows = [("hot", i, rng.randint(0, 50)) for i in range(300)]        # one key, many rows
    rows += [(f"k{i % 7}", i, rng.randint(0, 50)) for i in range(60)]
    rows += [(None, 1000 + i, i) for i in range(3)]
    df = spark.createDataFrame(rows, "k string, o int, v int")
    prev = {(r["k"], r["o"]): r["prev_v"]
            for r in with_previous(df, "k", ["o"], ["v"], partitions=6).collect()}
    run = {(r["k"], r["o"]): r["m"]
           for r in with_running_agg(df, "k", ["o"], F.col("v"), "m", "max", False, 6).collect()}
    by_key = {}
    for k, o, v in sorted(rows, key=lambda t: (t[0] is not None, t[0] or "", t[1])):
        by_key.setdefault(k, []).append((o, v))
    for k, seq in by_key.items():
        best = None
        for i, (o, v) in enumerate(seq):
            assert prev[(k, o)] == (seq[i - 1][1] if i else None)
            assert run[(k, o)] == best
            best = v if best is None else max(best, v)


# -- standardize ----------------------------------------------------------------

def test_rename_swaps_and_rejects_missing(spark):
    df = spark.createDataFrame([(1, 2)], "a int, b int")
    out = st.rename_columns(df, {"a": "b", "b": "a"})
    assert out.columns == ["b", "a"] and tuple(out.first()) == (1, 2)
    with pytest.raises(ValueError):
        st.rename_columns(df, {"zz": "y"})


def test_map_values_and_strict_dates(spark):
    df = spark.createDataFrame([(10, "2025-02-28"), (30, "2025-02-30"), (None, " 2025-01-01"),
                                (20, "2025-01-01\n")], "code bigint, d string")
    out = st.map_values(df, "code", "label", {"10": "HIP", "20": "KNEE"}) \
        .withColumn("p", strict_date("d")).collect()
    assert [r["label"] for r in out] == ["HIP", "30", None, "KNEE"]
    assert [r["p"] for r in out] == [dt.date(2025, 2, 28), None, None, None]


def test_latest_per_key_ranks_null_dates_last_and_keeps_null_key_group(spark):
    rows = [("p", "PRC_1", dt.date(2025, 1, 2)), ("p", "PRC_2", dt.date(2025, 1, 2)),
            ("p", "PRC_3", None), (None, "PRC_4", None), (None, "PRC_5", dt.date(2020, 1, 1))]
    df = spark.createDataFrame(rows, "patient_id string, procedure_id string, procedure_date date") \
        .withColumn("loaded_at", F.current_timestamp())
    got = {r["patient_id"]: r["procedure_id"]
           for r in st.latest_per_key(df, ["patient_id"], st.latest_procedure_order()).collect()}
    assert got == {"p": "PRC_2", None: "PRC_5"}


def test_round_half_even(spark):
    df = spark.createDataFrame([(30.25,), (30.75,), (-0.25,)], "x double")
    assert [r[0] for r in df.select(round_half_even("x")).collect()] == [30.2, 30.8, -0.2]


# -- joins ----------------------------------------------------------------------

def test_ledger_matches_real_joins_for_every_type(spark):
    left = spark.createDataFrame([(1, "a"), (2, "b"), (None, "c"), (1, "d"), (3, "e")], "k int, v string")
    right = spark.createDataFrame([(1, "x"), (1, "y"), (None, "z"), (4, "w")], "k int, w string")
    ledger = {r["join_type"]: r for r in jn.join_type_ledger(left, right, "k").collect()}
    for how in jn.JOIN_TYPES:
        real = jn.join_keyed(left, right, "k", how, bypass_null_keys=False).count()
        assert jn.join_keyed(left, right, "k", how, bypass_null_keys=True).count() == real, how
        r = ledger[how]
        assert r["output_rows"] == real, how
        assert (r["left_rows"], r["right_rows"], r["matched_both"], r["left_only"]) == (5, 4, 2, 3)
        assert r["unmatched_pct"] == pytest.approx(60.0)


def test_ledger_of_empty_left_side(spark):
    left = spark.createDataFrame([], "k int")
    right = spark.createDataFrame([(1,)], "k int")
    r = jn.join_ledger_row(left, right, "k").first()
    assert (r["left_rows"], r["output_rows"], r["unmatched_pct"]) == (0, 0, 0.0)


def test_window_flag_bounds(spark):
    df = spark.createDataFrame([(gap,) for gap in (-1, 0, 90, 91, None)], "gap int") \
        .withColumn("d", F.lit(dt.date(2025, 1, 1))) \
        .withColumn("r", F.date_format(F.date_add("d", F.col("gap")), "yyyy-MM-dd"))
    got = [r[0] for r in df.select(ms.event_within_window("d", "r")).collect()]
    assert got == [0, 1, 1, 0, 0]


def test_bmi_zero_height_is_null(spark):
    df = spark.createDataFrame([(0.0, 150.0), (60.0, 150.0)], "h double, w double")
    assert [r[0] for r in df.select(ms.bmi("w", "h")).collect()] == [None, 29.3]


# -- contract -------------------------------------------------------------------

RULES = Contract((
    Rule("bmi", "Float64", False, "range", 12.0, 80.0),
    Rule("note", "String", True, "range", 0.0, 1.0),
    Rule("pid", "String", False, "regex", pattern=r"^PRC_\d{6}\z"),
    Rule("flag", "Int64", False, "isin", allowed=("0", "1")),
))


def test_every_row_lands_in_exactly_one_output(spark):
    rows = [(11.9, None, "PRC_000001", 0), (12.0, None, "PRC_000001", 1), (80.0, 0.5, "PRC_000001", 1),
            (80.1, None, "PRC_000001", 0), (float("nan"), None, "PRC_000001", 0),
            (20.0, None, "PRC_000001\n", 0), (20.0, None, None, 0), (20.0, None, "PRC_000002", 2)]
    df = spark.createDataFrame(rows, "bmi double, note double, pid string, flag bigint")
    clean = ct.validate_clean(df, RULES).collect()
    quarantine = ct.validate_quarantine(df, RULES).collect()
    assert len(clean) + len(quarantine) == len(rows)
    assert sorted(r["bmi"] for r in clean) == [12.0, 80.0]


def test_config_errors():
    with pytest.raises(ConfigError):
        Contract((Rule("x", "Decimal", False),)).validate()
    with pytest.raises(ConfigError):
        Contract((Rule("x", "String", False, "unique"),)).validate()
    assert CohortConfig.from_dict({"columns": {}}).contract.rules == ()


def test_reasons_list_every_failed_check(spark):
    df = spark.createDataFrame([(None, None, "bad", 3)], "bmi double, note double, pid string, flag bigint")
    r = ct.quarantine_reasons(df, RULES, keep=("pid",)).first()
    assert r["failed"] == ["bmi:not_null", "flag:isin", "pid:regex"] and r["n_failed"] == 3


# -- imputation -------------------------------------------------------------------

def test_tiered_imputation(spark):
    # The reference case: symmetric clean strata, a sentinel and a NULL.
    clean = spark.createDataFrame([("HIP", 28.0), ("HIP", 30.0), ("HIP", 32.0),
                                   ("KNEE", 38.0), ("KNEE", 40.0), ("KNEE", 42.0)], "joint_type string, bmi double")
    quarantine = spark.createDataFrame([("HIP", 999.0), ("KNEE", None), ("ANKLE", None),
                                        ("HIP", 95.0), (None, None)], "joint_type string, bmi double")
    got = [tuple(r) for r in im.impute_tiered(clean, quarantine, ["bmi"], "joint_type").collect()]
    assert sorted(got, key=str) == sorted([("HIP", 30.0), ("KNEE", 40.0), ("ANKLE", 35.0),
                                           ("HIP", 95.0), (None, 35.0)], key=str)
    q_fallback = im.impute_tiered(clean, quarantine, ["bmi"], "joint_type", fallback="quarantine")
    assert {r["bmi"] for r in q_fallback.where("joint_type = 'ANKLE'").collect()} == {95.0}


def test_stratum_median_skips_sentinel(spark):
    df = spark.createDataFrame([("A", v) for v in (20.0, 21.0, 40.0, 999.0)], "joint_type string, bmi double")
    assert im.stratum_medians(df, "bmi", "joint_type").first()["bmi_ref_median"] == 21.0


# -- summaries --------------------------------------------------------------------

def test_summary_table_marks_missing_stratum(spark):
    clean = spark.createDataFrame(
        [("HIP", 60.0, 25.0, 100.0, 1), ("HIP", 70.0, 27.0, 120.0, 0)],
        "joint_type string, age_at_procedure double, bmi double, surgical_duration_min double, readmit_90day bigint")
    report = sm.summary_table(sm.stratum_summary(clean), clean).collect()
    assert report[0]["hip"] == "2 (100.0%)" and report[0]["total"] == "2 (100.0%)"
    assert all(r["knee"] == "--" for r in report) and report[1]["total"] == "--"
    assert report[2]["hip"] == "26.0 [25.0–27.0]"


def test_top_by_count_keeps_ties(spark):
    counts = spark.createDataFrame([("a", 5), ("b", 4), ("c", 4), ("d", 3), ("e", 1)], "p string, n long")
    got = {r["p"]: r["rank"] for r in top_by_count(counts, "n", 2).collect()}
    assert got == {"a": 1, "b": 2, "c": 2}


def test_salted_lookup_join_equals_plain_join(spark):
    rows = spark.createDataFrame([("hot", i) for i in range(200)] + [("b", 1), (None, 2)], "k string, id int")
    lookup = spark.createDataFrame([("hot", 10), ("b", 20), (None, 30)], "k string, v int")
    got = sorted((tuple(r) for r in salted_lookup_join(rows, lookup, ["k"], ["id"], salts=7).collect()), key=repr)
    want = sorted(((k, i, {"hot": 10, "b": 20, None: 30}[k]) for k, i in
                   [("hot", i) for i in range(200)] + [("b", 1), (None, 2)]), key=repr)
    assert got == want


def test_missing_mapped_column_fails_the_job(spark, tmp_path):
    import shutil

    from cohortkit.config import ConfigError
    from cohortkit.plans import cohort as ch
    from cohortkit.sources import feeds
    src = os.environ.get("TEST_DATA_DIR")
    if not src:
        pytest.skip("TEST_DATA_DIR is not set")
    folder = tmp_path / "extract"
    folder.mkdir()
    for t in (feeds.READMISSIONS, feeds.PATIENTS, feeds.COLUMN_MAPPINGS, feeds.VALUE_MAPPINGS,
              feeds.CONTRACT_RULES):
        shutil.copy(f"{src}/sf0.001/{t}.parquet", folder / f"{t}.parquet")
    # A procedure feed that lost its surgery-date column.
    spark.read.parquet(f"{src}/sf0.001/src_procedures.parquet").drop("surg_dt") \
        .write.parquet(str(folder / "src_procedures.parquet"))
    with pytest.raises((ConfigError, feeds.SchemaMismatch)):
        ch.standardize_procedures_job(spark, str(folder)).collect()


def test_quantiles_without_adaptive_execution_use_the_salted_join(spark):
    rows = [("hot", float(i % 17)) for i in range(300)] + [("b", 1.0), ("b", 2.0), (None, 4.0)]
    df = spark.createDataFrame(rows, "g string, x double")
    specs = [("q1", 0.25, "nearest"), ("m", 0.5, "median")]
    with_aqe = sorted(tuple(r) for r in exact_quantiles(df, "x", by=["g"], specs=specs).collect() if r[0])
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        without = sorted(tuple(r) for r in exact_quantiles(df, "x", by=["g"], specs=specs).collect() if r[0])
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert with_aqe == without


def test_merging_a_batch_twice_changes_nothing(spark, tmp_path):
    from cohortkit.operators.upsert import CurrentTable
    rows = spark.createDataFrame(
        [("a", 1, "x"), ("a", 3, "y"), ("b", 2, "z"), ("a", 2, "w"), ("c", 5, None), ("c", 5, None)],
        "k string, t int, v string")
    table = CurrentTable(spark, str(tmp_path / "t"), "k", [F.col("t").desc()], ["k", "t", "v"])
    for i, (lo, hi) in enumerate([(0, 2), (2, 3), (3, 6)]):
        batch = rows.where((F.col("t") > lo) & (F.col("t") <= hi))
        assert table.merge(f"{i:03d}", batch)
        assert not table.merge(f"{i:03d}", batch)          # a second merge is a no-op
    got = sorted(tuple(r) for r in table.current().collect())
    assert got == [("a", 3, "y"), ("b", 2, "z"), ("c", 5, None)]
