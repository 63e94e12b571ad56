"""Statistics of the store: score regression, correlations and score distributions.

Regressions use MLlib's ``LinearRegression``: its normal-equation solver
aggregates the 12 x 12 Gram matrix on the executors (a combinable sum, so
skew cannot hurt) and only that matrix reaches the driver. Correlations are
one aggregate of co-moments. Box statistics read exact quartiles off numbered
scores; the approximate quartiles use mergeable sketches.
"""

from __future__ import annotations

from pyspark.ml.evaluation import RegressionEvaluator
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pickwise import constants as K
from pickwise.functions.frames import attach_row
from pickwise.operators.ranks import group_row_number

REGRESSION_FEATURES = ["pts", "fg3m", "fgm", "fga", "ftm", "fta", "reb", "ast", "stl", "blk", "tov"]
CORRELATION_VARIABLES = REGRESSION_FEATURES + ["fantasy_ppg"]


def fit_scores(rows: DataFrame):
    """The feature assembler and the least-squares fit of ``fantasy_ppg`` on the eleven stats."""
    assembler = VectorAssembler(inputCols=REGRESSION_FEATURES, outputCol="features")
    lr = LinearRegression(featuresCol="features", labelCol="fantasy_ppg", regParam=0.0, fitIntercept=True)
    data = assembler.transform(rows.select("player_id", "season", "position", *REGRESSION_FEATURES, "fantasy_ppg"))
    return assembler, lr.fit(data)


def score_regression(spark: SparkSession, rows: DataFrame) -> tuple[DataFrame, object]:
    """Least squares of score on the eleven stats: train on past seasons, test on the current one.

    Returns the one-row summary and the fitted model (None without training rows).
    """
    train = rows.where(F.col("season").isin(*K.REGRESSION_TRAIN_SEASONS)).cache()
    test = rows.where(F.col("season") == K.REGRESSION_TEST_SEASON)
    schema = T.StructType(
        [
            T.StructField("train_rows", T.LongType()),
            T.StructField("test_rows", T.LongType()),
            T.StructField("train_r2", T.DoubleType()),
            T.StructField("test_rmse", T.DoubleType()),
            T.StructField(
                "coefficients",
                T.ArrayType(T.StructType([T.StructField("feature", T.StringType()), T.StructField("coef", T.DoubleType())])),
            ),
        ]
    )
    n_train = train.count()
    if n_train == 0:
        return spark.createDataFrame([], schema), None
    assembler, model = fit_scores(train)
    n_test = test.count()
    rmse = None
    if n_test:
        pred = model.transform(assembler.transform(test))
        rmse = RegressionEvaluator(labelCol="fantasy_ppg", predictionCol="prediction", metricName="rmse").evaluate(pred)
    coefs = sorted(
        zip(REGRESSION_FEATURES, [float(c) for c in model.coefficients]), key=lambda fc: -fc[1]
    )
    row = (n_train, n_test, float(model.summary.r2), rmse, [{"feature": f, "coef": c} for f, c in coefs])
    train.unpersist()
    return spark.createDataFrame([row], schema), (assembler, model)


def feature_importance(spark: SparkSession, rows: DataFrame) -> DataFrame:
    """The regression fitted on all seasons; raw coefficients ranked by magnitude."""
    schema = "feature string, coef double, rank int"
    if rows.isEmpty():
        return spark.createDataFrame([], schema)
    _, model = fit_scores(rows)
    coefs = [float(c) for c in model.coefficients]
    order = sorted(range(len(coefs)), key=lambda i: (-abs(coefs[i]), i))
    rank = {i: r + 1 for r, i in enumerate(order)}
    return spark.createDataFrame(
        [(REGRESSION_FEATURES[i], coefs[i], rank[i]) for i in range(len(coefs))], schema
    )


def predicted_vs_actual(rows: DataFrame, fitted) -> DataFrame:
    """Current-season rows with prediction, actual score and the padded joint range."""
    test = rows.where(F.col("season") == K.REGRESSION_TEST_SEASON)
    if fitted is None:
        return test.select(
            "player_id", "position", F.lit(None).cast("double").alias("predicted"),
            F.col("fantasy_ppg").alias("actual"), F.lit(None).cast("double").alias("lo"),
            F.lit(None).cast("double").alias("hi"),
        ).where(F.lit(False))
    assembler, model = fitted
    pred = model.transform(assembler.transform(test)).select(
        "player_id", "position", F.col("prediction").alias("predicted"), F.col("fantasy_ppg").alias("actual")
    )
    bounds = pred.agg(
        (F.min(F.least("predicted", "actual")) - 2).alias("lo"),
        (F.max(F.greatest("predicted", "actual")) + 2).alias("hi"),
    )
    return attach_row(pred, bounds)


def correlation_matrix(rows: DataFrame) -> DataFrame:
    """Pearson r for every ordered pair of the 12 variables, in one aggregate pass."""
    v = CORRELATION_VARIABLES
    aggs = [F.stddev_samp(x).alias(f"sd_{i}") for i, x in enumerate(v)]
    for i in range(len(v)):
        for j in range(i + 1, len(v)):
            aggs.append(F.covar_samp(v[i], v[j]).alias(f"cv_{i}_{j}"))
    stats = rows.select(*[F.col(x).cast("double") for x in v]).agg(*aggs)
    entries = []
    for i, x in enumerate(v):
        for j, y in enumerate(v):
            sd_i, sd_j = F.col(f"sd_{i}"), F.col(f"sd_{j}")
            if i == j:
                r = F.when(sd_i > 0, F.lit(1.0))
            else:
                a, b = min(i, j), max(i, j)
                r = F.when((sd_i > 0) & (sd_j > 0), F.try_divide(F.col(f"cv_{a}_{b}"), sd_i * sd_j))
            entries.append(F.struct(F.lit(x).alias("x"), F.lit(y).alias("y"), r.cast("double").alias("r")))
    return stats.select(F.explode(F.array(*entries)).alias("e")).select("e.*")


def _score_at(index: Column) -> Column:
    """The score ``s`` at a fractional 0-based index, between the two scores whose ``place`` is next to it."""
    below, above = F.floor(index), F.ceil(index)
    low = F.max(F.when(F.col("place") == below + 1, F.col("s")))
    high = F.max(F.when(F.col("place") == above + 1, F.col("s")))
    return F.when(low == high, low).otherwise((above - index) * low + (index - below) * high)


def position_box_stats(view: DataFrame) -> DataFrame:
    """Quartiles (linear interpolation), 1.5 IQR whiskers and outliers per position, current season.

    Scores are numbered in a sort over many tasks, so no task holds all scores of a position.
    """
    rows = view.where(
        (F.col("season") == K.CURRENT_SEASON)
        & (F.col("gp") >= K.RANK_MIN_GAMES)
        & F.col("fantasy_ppg").isNotNull()
        & F.col("position").isin(*K.BOX_POSITIONS)
    ).select("position", "player_id", F.col("fantasy_ppg").alias("s"))
    placed = group_row_number(rows, ["position"], ["s", "player_id"], "place")
    sizes = placed.groupBy("position").agg(F.count(F.lit(1)).alias("n"))
    quartiles = [_score_at((F.col("n") - 1) * p).alias(q) for p, q in ((0.25, "q1"), (0.5, "median"), (0.75, "q3"))]
    q = placed.join(F.broadcast(sizes), "position").groupBy("position", "n").agg(*quartiles)
    q = q.withColumn("iqr", F.col("q3") - F.col("q1"))
    j = rows.join(F.broadcast(q), "position")
    low_fence = F.col("q1") - 1.5 * F.col("iqr")
    high_fence = F.col("q3") + 1.5 * F.col("iqr")
    # A score below the low whisker is exactly a score below the low fence
    # (and likewise above), so only the outliers themselves are collected.
    outside = (F.col("s") < low_fence) | (F.col("s") > high_fence)
    agg = j.groupBy("position", "n", "q1", "median", "q3").agg(
        F.min(F.when(F.col("s") >= low_fence, F.col("s"))).alias("whisker_low"),
        F.max(F.when(F.col("s") <= high_fence, F.col("s"))).alias("whisker_high"),
        F.array_sort(F.collect_list(F.when(outside, F.col("s")))).alias("outliers"),
    )
    return agg.select(
        "position", F.col("n").cast("long"), "q1", "median", "q3", "whisker_low", "whisker_high", "outliers"
    )


def approx_position_quartiles(view: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate score quartiles per season and position (rank error about n / accuracy)."""
    rows = view.where((F.col("gp") >= K.RANK_MIN_GAMES) & F.col("position").isin(*K.BOX_POSITIONS))
    agg = rows.groupBy("season", "position").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("fantasy_ppg", [0.25, 0.5, 0.75], accuracy).alias("_q"),
    )
    return agg.select(
        "season", "position", F.col("n").cast("long"),
        F.col("_q")[0].alias("q1"), F.col("_q")[1].alias("median"), F.col("_q")[2].alias("q3"),
    )
