"""Snapshots that write only the seasons they touch, and quartiles off numbered scores."""

import os

import numpy as np
from pyspark.sql import functions as F

from pickwise import constants as K
from pickwise.operators import analysis


def scores(spark, *rows):
    return spark.createDataFrame(list(rows), "player_id long, season string, fantasy_ppg double")


def test_quartiles_match_numpy(spark):
    rng = np.random.default_rng(4)
    by_position = {"PG": rng.normal(20, 9, 501).round(2), "C": np.array([7.0]), "SF": np.array([1.0, 1.0, 2.0, 90.0, 1.0, 3.0])}
    rows = [(i, p, float(s)) for p, values in by_position.items() for i, s in enumerate(values)]
    view = spark.createDataFrame(rows, "player_id long, position string, fantasy_ppg double")
    view = view.withColumns({"season": F.lit(K.CURRENT_SEASON), "gp": F.lit(20)})
    found = {r.position: r for r in analysis.position_box_stats(view).collect()}
    assert found.keys() == by_position.keys()
    for position, values in by_position.items():
        r, q = found[position], np.percentile(values, [25, 50, 75])
        low, high = q[0] - 1.5 * (q[2] - q[0]), q[2] + 1.5 * (q[2] - q[0])
        assert r.n == len(values) and np.allclose([r.q1, r.median, r.q3], q)
        assert (r.whisker_low, r.whisker_high) == (min(values[values >= low]), max(values[values <= high]))
        assert r.outliers == sorted(values[(values < low) | (values > high)])
