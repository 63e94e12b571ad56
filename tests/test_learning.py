"""The preference fits, skew-safe numbering, splits and folds."""

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pickwise.operators.ranks import group_row_number


def numpy_fit(x, y, w, C=1.0):
    """Independent Newton solve of 0.5|b[1:]|^2 + C sum w logloss with NumPy."""
    X = np.hstack([np.ones((len(x), 1)), x])
    b = np.zeros(X.shape[1])
    reg = np.eye(X.shape[1])
    reg[0, 0] = 0.0
    for _ in range(100):
        p = 1.0 / (1.0 + np.exp(-X @ b))
        g = C * X.T @ (w * (p - y)) + reg @ b
        H = C * (X * (w * p * (1 - p))[:, None]).T @ X + reg
        step = np.linalg.solve(H, g)
        b = b - step
        if np.max(np.abs(step)) < 1e-13:
            break
    return b


def expected_fit(x, w):
    std = np.sqrt(w @ x**2 / w.sum())
    return numpy_fit(np.vstack([x / std, -x / std]), np.repeat([1.0, 0.0], len(x)), np.tile(w, 2))[1:], std


def test_group_row_number_matches_window(spark):
    rng = np.random.default_rng(1)
    groups = [0] * 3000 + list(rng.integers(1, 50, size=1000))
    df = spark.createDataFrame([(int(g), i, float(rng.random())) for i, g in enumerate(groups)], "g long, id long, v double")
    ours = group_row_number(df, ["g"], ["v", "id"], out="rn", partitions=7)
    w = Window.partitionBy("g").orderBy("v", "id")
    theirs = df.withColumn("rn2", F.row_number().over(w))
    j = ours.join(theirs, ["g", "id"])
    assert j.count() == 4000 and j.where("rn != rn2").count() == 0
