"""Ordinary least squares for many groups in one pass."""

from __future__ import annotations

from collections.abc import Sequence
from decimal import Decimal
from fractions import Fraction
from itertools import combinations_with_replacement
from math import sqrt

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarnhouse.session import register_modules_by_value

register_modules_by_value(__name__)


def fit_least_squares(
    df: DataFrame,
    keys: Sequence[str],
    features: Sequence[str],
    target: str,
    min_rows: int = 1,
) -> DataFrame:
    """Fit ``target = intercept + weights * features`` for each group, on non-null integer columns.

    The result has ``n_rows``, ``intercept``, ``<feature>_weight`` and ``rmse``. The fitted values are null for a group
    that has fewer than ``min_rows`` rows or no unique solution.

    Spark counts duplicate points and aggregates each group to its cross-product sums. Both the sums and the solution
    of the normal equations are exact, so detecting collinear features needs no numerical tolerance.
    """
    terms = [
        term.cast("decimal(19,0)")
        for term in (F.lit(1), *map(F.col, (*features, target)))
    ]
    n_terms, count = len(terms), F.col("count")

    @F.arrow_udf("array<double>")
    def solve_udf(sums: pa.Array) -> pa.Array:
        return pa.array(
            [_solve_normal_equations(group, n_terms) for group in sums.to_pylist()],
            pa.list_(pa.float64()),
        )

    cross_products = (
        F.sum(count * left * right)
        for left, right in combinations_with_replacement(terms, 2)
    )
    output_cols = ["intercept", *(f"{feature}_weight" for feature in features), "rmse"]
    return (
        df.groupBy(*keys, *features, target)
        .count()
        .groupBy(*keys)
        .agg(F.sum(count).alias("n_rows"), F.array(*cross_products).alias("sums"))
        .withColumn("fit", F.when(F.col("n_rows") >= min_rows, solve_udf("sums")))
        .select(
            *keys,
            "n_rows",
            *(F.get("fit", i).alias(name) for i, name in enumerate(output_cols)),
        )
    )


def _solve_normal_equations(
    sums: Sequence[Decimal], n_terms: int
) -> list[float] | None:
    """Run Gauss-Jordan elimination on the Gram matrix, leaving the weights and squared error in its last column."""
    matrix = [[Fraction(0)] * n_terms for _ in range(n_terms)]
    for (row, column), total in zip(
        combinations_with_replacement(range(n_terms), 2), sums
    ):
        matrix[row][column] = matrix[column][row] = Fraction(total)
    n_rows = matrix[0][0]
    for pivot in range(n_terms - 1):
        if matrix[pivot][pivot] == 0:
            return None
        pivot_row = [value / matrix[pivot][pivot] for value in matrix[pivot]]
        matrix = [
            [value - row[pivot] * scaled for value, scaled in zip(row, pivot_row)]
            for row in matrix
        ]
        matrix[pivot] = pivot_row
    *weights, squared_error = (row[-1] for row in matrix)
    return [*map(float, weights), sqrt(squared_error / n_rows)]
