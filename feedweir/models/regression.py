"""Ordinary least squares via the normal equations, using a single aggregation of cross products."""

from collections.abc import Sequence
from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit


def fit_linear(train_df: DataFrame, features: Sequence[str], target: str) -> Column:
    """Regress ``target`` on a few ``features`` plus an intercept and return the prediction column.

    The model is a native column expression, so scoring needs no UDF. Constant or collinear
    features, or empty input, produce the minimum-norm solution.
    """
    terms = ["1D", *features, target]
    pairs = list(combinations_with_replacement(range(len(terms)), 2))
    sums = train_df.selectExpr(
        *(f"sum({terms[i]} * {terms[j]})" for i, j in pairs)
    ).first()
    moments = np.zeros((len(terms), len(terms)))
    for (i, j), total in zip(pairs, sums):
        moments[i, j] = moments[j, i] = total or 0.0
    intercept, *weights = np.linalg.lstsq(moments[:-1, :-1], moments[:-1, -1], 1e-12)[
        0
    ].tolist()
    return sum(
        (weight * col(name) for weight, name in zip(weights, features)), lit(intercept)
    )
