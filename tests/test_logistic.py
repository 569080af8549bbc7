"""Logistic regression by Newton steps."""

from __future__ import annotations

import math
import pickle

from pyspark.sql import functions as F

from vinylgraph.operators.logistic import fit_logistic


def test_one_yes_or_no_feature_gives_the_observed_shares(spark):
    # With one feature of two values, the best model says how often label 1 came with each.
    rows = spark.createDataFrame(
        [(1.0, 1.0, 30, 7.0), (1.0, 0.0, 10, 7.0), (0.0, 1.0, 5, 7.0), (0.0, 0.0, 45, 7.0)],
        "seen double, label double, weight long, constant double",
    )
    model = fit_logistic(rows, ["seen", "constant"], penalty=0.0)
    got = spark.range(2).select(model.probability(seen=F.col("id"), constant=F.lit(7.0)).alias("p")).collect()
    assert all(math.isclose(row.p, share, abs_tol=1e-4) for row, share in zip(got, (0.1, 0.75), strict=True))
    # a model is plain numbers, so it can go to any task
    assert pickle.loads(pickle.dumps(model)) == model


def test_no_rows_give_one_half(spark):
    model = fit_logistic(spark.createDataFrame([], "x double, label double, weight long"), ["x"])
    assert spark.range(1).select(model.probability(x=F.lit(3.0)).alias("p")).first().p == 0.5
