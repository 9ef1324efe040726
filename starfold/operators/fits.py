"""Helpers for training many independent models in the same Spark jobs.

An operator that supports cross-validation fits one model per value of the ``fit_no`` column, and
scores each row with the model for its fit number. Thirty folds then take as many passes as one. A
DataFrame without that column is treated as a single fit. The number of fits is set by the job
configuration and never grows with the data.
"""

from collections.abc import Mapping
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_remove, col, explode, get, lit, sequence

from starfold.functions.literals import nested_literal

FIT_COLUMN = "fit_no"
DEFAULT_FIT = 0


def with_fit_number(df: DataFrame) -> DataFrame:
    """Add the fit number column with its default value if it is missing."""
    return (
        df if FIT_COLUMN in df.columns else df.withColumn(FIT_COLUMN, lit(DEFAULT_FIT))
    )


def lookup_by_fit(values: Mapping[int, Any], data_type: str) -> Column:
    """Look up the value for each row's fit number, returning null for fits missing from ``values``."""
    dense_values = [values.get(fit) for fit in range(max(values, default=-1) + 1)]
    return get(nested_literal(dense_values, f"array<{data_type}>"), col(FIT_COLUMN))


def folds_to_train_test(df: DataFrame, num_folds: int) -> tuple[DataFrame, DataFrame]:
    """Expand rows with a ``fold`` and an optional ``repeat_no`` into training and test sets for every fit.

    Fits are numbered from 1, by repeat and then by fold. Each tests on its own fold and trains on the rest.
    """
    fit_offset = (
        (col("repeat_no") - 1) * num_folds if "repeat_no" in df.columns else lit(0)
    )
    test_fit = fit_offset + col("fold")
    train_fits = array_remove(
        sequence(fit_offset + 1, fit_offset + num_folds), test_fit
    )
    columns = df.drop("fold", "repeat_no").columns
    return df.select(explode(train_fits).alias(FIT_COLUMN), *columns), df.select(
        test_fit.alias(FIT_COLUMN), *columns
    )
