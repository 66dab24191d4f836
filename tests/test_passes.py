"""Plans that read, shuffle and write a table no more often than needed."""

import os

from cohortkit.operators.impute import impute_tiered
from cohortkit.plans import build, cohort
from cohortkit.plans.audits import attribute_conflicts
from cohortkit.session import work_root


def test_only_patients_with_differing_values_are_counted(spark):
    nan = float("nan")
    rows = spark.createDataFrame([("a", "x", 1.0, 2.0), ("a", "x", 1.0, 2.0), ("b", None, nan, 2.0), ("b", None, nan, 2.0),
                                  ("c", None, 1.0, 2.0), ("c", "x", 1.0, 3.0), ("c", "x", 1.0, 3.0), (None, "x", 1.0, 2.0),
                                  (None, "x", None, 2.0)], "pt_ref_id string, dob string, ht_in double, wt_lbs double")
    found = attribute_conflicts(rows)
    assert sorted(map(tuple, found.collect()), key=str) == [("c", 3, 2, 2, 1, 2, 2.0, 3.0), (None, 2, 2, 1, 2, 1, 2.0, 2.0)]
    # The copies that distinct counts make of a row come after the other patients are gone.
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    assert plan.index("Expand") < plan.index("LeftSemi")


def test_features_are_written_once(spark, data_dir, monkeypatch):
    monkeypatch.setattr(cohort, "_STAGE_TABLES", {})
    run = cohort.CohortRun.from_folder(spark, f"{data_dir}/sf0.001", materialize=True)
    assert run.features.columns == cohort.FEATURE_COLUMNS
    assert sorted(name for _, name in cohort._STAGE_TABLES) == ["fences", "joined"]
    folder = f"{work_root(spark)}/cohortkit/materialized".replace("file:", "")
    assert all(os.path.dirname(path).replace("file:", "") == folder for path in cohort._STAGE_TABLES.values())


def test_first_load_is_not_compared_with_an_empty_log(spark, tmp_path, monkeypatch):
    compared, missing_rows = [], build.missing_rows
    monkeypatch.setattr(build, "missing_rows", lambda feed, applied: compared.append(1) or missing_rows(feed, applied))
    feed = spark.range(50).selectExpr("id % 40 as id", "timestamp_seconds(id * 40000) as loaded_at")
    log = str(tmp_path / "log")
    first = build.append_missing(feed.where("id < 30"), log)
    assert not compared and build.read_log(feed, log, first).count() == feed.where("id < 30").count()
    both = build.append_missing(feed, log)
    assert compared == [1] and len(both) == 2 and build.read_log(feed, log, both).exceptAll(feed).isEmpty()
    assert build.read_log(feed, log, both).count() == 50 and build.append_missing(feed, log) == both
