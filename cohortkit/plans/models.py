"""Models over the clean cohort: a BMI-on-age line per joint type, iterated
IQR trimming, a readmission risk model, patient clusters and chained
(round-robin regression) imputation.

Closed-form statistics are single aggregations.  The learned models use
Spark ML, whose optimizers aggregate gradients across executors, so training
scales with the cluster rather than with one machine.
"""

from __future__ import annotations

import itertools
from functools import reduce

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import OneHotEncoder, StandardScaler, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortkit.functions.columns import finite
from cohortkit.functions.quantiles import exact_quantiles
from cohortkit.functions.sequences import with_running_sum
from cohortkit.plans.cohort import DURATION, STRATUM, CohortRun
from cohortkit.session import materialize


def least_squares_by_group(df: DataFrame, y: str, x: str, by: list[str]) -> DataFrame:
    """Ordinary least squares of ``y`` on ``x`` per group, from one
    aggregation of numerically stable co-moments.  A group whose ``x`` never
    varies gets a NULL slope, the mean of ``y`` as intercept and a NULL
    r_squared."""
    fy, fx = finite(y), finite(x)
    both = F.when(fx.isNotNull(), fy)
    agg = df.groupBy(*by).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.covar_pop(fx, fy).alias("_cxy"), F.var_pop(F.when(fy.isNotNull(), fx)).alias("_vx"),
        F.var_pop(both).alias("_vy"), F.avg(both).alias("_my"),
        F.avg(F.when(fy.isNotNull(), fx)).alias("_mx"))
    slope = F.when(F.col("_vx") > 0, F.col("_cxy") / F.col("_vx"))
    r2 = F.when((F.col("_vx") > 0) & (F.col("_vy") > 0),
                F.col("_cxy") * F.col("_cxy") / (F.col("_vx") * F.col("_vy")))
    return agg.select(*by, "n_rows", slope.alias("slope"),
                      F.coalesce(F.col("_my") - slope * F.col("_mx"), F.col("_my")).alias("intercept"),
                      r2.alias("r_squared"))


def bmi_age_regression(spark: SparkSession, folder: str) -> DataFrame:
    """Least-squares line of BMI on age per joint type over the clean cohort."""
    clean = CohortRun.from_folder(spark, folder, materialize=True).clean
    return least_squares_by_group(clean, "bmi", "age_at_procedure", [STRATUM])


def iterated_iqr_trimming(spark: SparkSession, folder: str, k: float = 1.5) -> DataFrame:
    """Repeat IQR fencing of duration, removing values outside the fences each
    round, until a round removes nothing (that round included).

    The values are materialized once; each round is one distributed exact
    quantile job and returns a single row to the driver, which decides
    whether another round is needed.
    """
    procs = CohortRun.from_folder(spark, folder).procedures
    values = materialize(procs.select(finite(DURATION).alias("v")).where(F.col("v").isNotNull()), "durations")
    rounds = []
    keep = F.lit(True)
    for rnd in itertools.count(1):      # every other round removes a value, so this ends
        current = values.where(keep)
        q = exact_quantiles(current, "v", [0.25, 0.75], names=["q1", "q3"])
        iqr = F.col("q3") - F.col("q1")
        fences = q.select("n_values", "q1", "q3", (F.col("q1") - F.lit(k) * iqr).alias("lo"),
                          (F.col("q3") + F.lit(k) * iqr).alias("hi"))
        row = (current.crossJoin(F.broadcast(fences))
               .groupBy("n_values", "q1", "q3", "lo", "hi")
               .agg(F.count_if((F.col("v") < F.col("lo")) | (F.col("v") > F.col("hi"))).alias("removed"))
               .collect())
        if not row or row[0]["n_values"] == 0:
            break
        r = row[0]
        rounds.append((rnd, r["n_values"], r["q1"], r["q3"], r["lo"], r["hi"], r["removed"]))
        if r["removed"] == 0:
            break
        keep = keep & (F.col("v") >= F.lit(r["lo"])) & (F.col("v") <= F.lit(r["hi"]))
    return spark.createDataFrame(
        rounds, "round int, n_values bigint, q1 double, q3 double, lower_fence double, "
                "upper_fence double, n_removed bigint")


NUMERIC_FEATURES = ["age_at_procedure", "bmi", DURATION]


RISK_FOLDS = 5
RISK_GROUPS = 10


def _risk_inputs(clean: DataFrame) -> DataFrame:
    return clean.select("procedure_id", "patient_id", "hospital_id", STRATUM, "readmit_90day",
                        *[finite(c).alias(c) for c in NUMERIC_FEATURES],
                        F.col("readmit_90day").cast("double").alias("label"))


def risk_scores(train: DataFrame, rows: DataFrame) -> DataFrame:
    """``rows`` with ``readmit_probability`` and ``prediction`` of a logistic
    model fitted on ``train``.  Missing numbers count as the training mean."""
    means = train.agg(*[F.avg(c).alias(c) for c in NUMERIC_FEATURES]).first().asDict()
    known = {c: 0.0 if mean is None else mean for c, mean in means.items()}
    model = Pipeline(stages=[
        StringIndexer(inputCols=[STRATUM, "hospital_id"], outputCols=["_joint_ix", "_hosp_ix"],
                      handleInvalid="keep"),
        OneHotEncoder(inputCols=["_joint_ix", "_hosp_ix"], outputCols=["_joint_oh", "_hosp_oh"],
                      handleInvalid="keep"),
        VectorAssembler(inputCols=NUMERIC_FEATURES, outputCol="_num", handleInvalid="keep"),
        StandardScaler(inputCol="_num", outputCol="_num_s", withMean=True, withStd=True),
        VectorAssembler(inputCols=["_num_s", "_joint_oh", "_hosp_oh"], outputCol="features"),
        LogisticRegression(featuresCol="features", labelCol="label", maxIter=50, regParam=0.01),
    ]).fit(train.fillna(known))
    return model.transform(rows.fillna(known)).withColumn("readmit_probability", vector_to_array("probability")[1])


def readmission_risk_model(spark: SparkSession, folder: str) -> DataFrame:
    """Fit a logistic model of 90-day readmission on age, BMI, duration,
    joint type and hospital over the clean cohort, and score every clean
    row with its predicted probability."""
    data = _risk_inputs(CohortRun.from_folder(spark, folder, materialize=True).clean)
    out_cols = ["procedure_id", "patient_id", "hospital_id", STRATUM, "readmit_90day"]
    if data.isEmpty():
        return data.select(*out_cols, F.lit(None).cast("double").alias("readmit_probability"),
                           F.lit(None).cast("int").alias("predicted_readmit"))
    return risk_scores(data, data).select(*out_cols, "readmit_probability",
                                          F.col("prediction").cast("int").alias("predicted_readmit"))


def scores_of_unseen_patients(rows: DataFrame, folds: int = RISK_FOLDS) -> DataFrame:
    """``readmit_90day`` and ``readmit_probability`` of all rows, each scored by
    a model fitted without any row of its patient.  Where no other patient
    exists, the probability is 0.5."""
    fold = F.pmod(F.xxhash64("patient_id"), F.lit(folds))
    rows = materialize(rows.withColumn("fold", fold), "risk_inputs")
    parts = []
    for n in range(folds):
        train, unseen = rows.where(F.col("fold") != n), rows.where(F.col("fold") == n)
        scored = (unseen.withColumn("readmit_probability", F.lit(0.5)) if train.isEmpty() or unseen.isEmpty()
                  else risk_scores(train, unseen))
        parts.append(scored.select("readmit_90day", "readmit_probability"))
    return reduce(DataFrame.union, parts)


def calibration_table(scored: DataFrame, groups: int = RISK_GROUPS) -> DataFrame:
    """Predicted and observed rates of ``groups`` equally large groups of rows
    in the order of their predictions."""
    scored = materialize(scored.withColumns({"all": F.lit(0), "row": F.monotonically_increasing_id()}), "risk_scores")
    placed = with_running_sum(scored, "all", ["readmit_probability", "row"], F.lit(1), "place")
    n, p = max(1, scored.count()), F.col("readmit_probability")
    # Rounding must not push a group's mean out of the range of its values.
    mean = F.greatest(F.min(p), F.least(F.max(p), F.avg(p)))
    return (placed.groupBy(F.expr(f"cast((place - 1) * {groups} div {n} + 1 as int)").alias("decile"))
            .agg(F.count(F.lit(1)).alias("n_rows"), mean.alias("predicted_rate"),
                 F.coalesce(F.sum("readmit_90day"), F.lit(0)).cast("long").alias("readmit_count"))
            .withColumn("observed_rate", F.col("readmit_count") / F.col("n_rows")))


def readmission_risk_calibration(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted against observed 90-day readmission by risk decile, on patients
    the model has not seen."""
    return calibration_table(scores_of_unseen_patients(
        _risk_inputs(CohortRun.from_folder(spark, folder, materialize=True).clean)))


N_CLUSTERS = 4
CLUSTER_SEED = 7


def patient_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster clean cohort rows by standardized age, BMI and duration
    (k-means, k-means|| initialisation) and return each row's cluster with
    the cluster's size and mean profile."""
    clean = CohortRun.from_folder(spark, folder, materialize=True).clean
    data = clean.select("procedure_id", "patient_id", STRATUM,
                        *[finite(c).alias(c) for c in NUMERIC_FEATURES]).dropna(subset=NUMERIC_FEATURES)
    pipe = Pipeline(stages=[
        VectorAssembler(inputCols=NUMERIC_FEATURES, outputCol="_raw"),
        StandardScaler(inputCol="_raw", outputCol="features", withMean=True, withStd=True),
        KMeans(k=N_CLUSTERS, seed=CLUSTER_SEED, featuresCol="features", predictionCol="cluster"),
    ])
    if data.isEmpty():
        assigned = data.withColumn("cluster", F.lit(None).cast("int"))
    else:
        assigned = pipe.fit(data).transform(data).drop("_raw", "features")
    profile = assigned.groupBy("cluster").agg(
        F.count(F.lit(1)).alias("cluster_size"),
        *[F.avg(c).alias(f"cluster_mean_{c}") for c in NUMERIC_FEATURES])
    # One row per cluster: k rows.
    return assigned.join(F.broadcast(profile), "cluster").select(
        "procedure_id", "patient_id", STRATUM, *NUMERIC_FEATURES, F.col("cluster").cast("int"),
        "cluster_size", *[f"cluster_mean_{c}" for c in NUMERIC_FEATURES])


IMPUTE_ROUNDS = 3
SENTINEL = 999.0


def chained_imputation(spark: SparkSession, folder: str, rounds: int = IMPUTE_ROUNDS) -> DataFrame:
    """Fill missing (NULL, NaN or sentinel) BMI, age and duration of
    quarantined rows by rounds of linear regressions of each variable on the
    other two, fitted on all rows where the variable is observed (clean rows
    and the observed values of quarantined rows).  Starts from clean-cohort
    medians.  Returns the quarantined rows with ``*_imputed`` flags."""
    run = CohortRun.from_folder(spark, folder, materialize=True)
    cols = NUMERIC_FEATURES

    def observed(c):
        x = finite(c)
        return F.when(x != F.lit(SENTINEL), x)

    both = (run.clean.select("procedure_id", *cols).withColumn("_q", F.lit(False))
            .unionByName(run.quarantine.select("procedure_id", *cols).withColumn("_q", F.lit(True)))
            .withColumn("_rid", F.monotonically_increasing_id()))
    both = materialize(both.select("_rid", "procedure_id", "_q",
                                   *[observed(c).alias(c) for c in cols],
                                   *[observed(c).isNull().alias(f"{c}_imputed") for c in cols]), "impute_input")
    med = exact_quantiles(both.where(~F.col("_q")), cols[0], [0.5], method="median", names=["m0"])
    meds = med.crossJoin(exact_quantiles(both.where(~F.col("_q")), cols[1], [0.5], method="median", names=["m1"])) \
        .crossJoin(exact_quantiles(both.where(~F.col("_q")), cols[2], [0.5], method="median", names=["m2"]))
    meds = meds.select("m0", "m1", "m2")
    cur = both.crossJoin(F.broadcast(meds)).select(
        "_rid", "procedure_id", "_q", *[f"{c}_imputed" for c in cols],
        *[F.coalesce(F.col(c), F.col(f"m{i}")).alias(c) for i, c in enumerate(cols)])
    for _ in range(rounds):
        for target in cols:
            others = [c for c in cols if c != target]
            assembler = VectorAssembler(inputCols=others, outputCol="_f", handleInvalid="skip")
            train = assembler.transform(cur.where(~F.col(f"{target}_imputed")))
            if train.isEmpty():
                continue
            lr = LinearRegression(featuresCol="_f", labelCol=target, regParam=0.0)
            model = lr.fit(train)
            pred = model.transform(assembler.transform(cur)).withColumn(
                target, F.when(F.col(f"{target}_imputed"), F.col("prediction")).otherwise(F.col(target)))
            cur = materialize(pred.drop("_f", "prediction"), "impute_round")
    return cur.where(F.col("_q")).select("procedure_id", *cols, *[f"{c}_imputed" for c in cols])
