"""Feature standardization with statistics that are fitted once and reused."""

from collections import defaultdict
from dataclasses import dataclass

import numpy as np
from pyspark.ml.functions import array_to_vector
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from starfold.operators.fits import FIT_COLUMN, lookup_by_fit, with_fit_number
from starfold.sources.storage import create_local_df


@dataclass(frozen=True)
class Scaler:
    """Feature means and population standard deviations per fit. Constant features are divided by 1.

    MLlib's scaler uses the sample standard deviation instead, and fits only one dataset at a time.
    """

    means: dict[int, list[float]]
    deviations: dict[int, list[float]]

    @classmethod
    def fit(cls, df: DataFrame) -> "Scaler":
        """Compute the statistics of the ``features`` arrays in one pass. All values must be finite."""
        metrics = Summarizer.metrics("count", "min", "max", "mean", "variance")
        summary = metrics.summary(array_to_vector(col("features")))
        means, deviations = {}, {}
        for fit, (count, *vectors) in (
            with_fit_number(df).groupBy(FIT_COLUMN).agg(summary).collect()
        ):
            minimum, maximum, mean, sample_variance = (
                vector.toArray() for vector in vectors
            )
            means[fit] = np.where(minimum == maximum, minimum, mean).tolist()
            deviations[fit] = np.where(
                minimum == maximum, 1.0, np.sqrt(sample_variance * (count - 1) / count)
            ).tolist()
        return cls(means, deviations)

    @classmethod
    def from_table(cls, statistics: DataFrame) -> "Scaler":
        """Load a scaler from a table with one row per fit and feature."""
        means = defaultdict(list)
        deviations = defaultdict(list)
        for row in sorted(statistics.collect(), key=lambda row: row.feature_no):
            means[row[FIT_COLUMN]].append(row.mean)
            deviations[row[FIT_COLUMN]].append(row.deviation)
        return cls(dict(means), dict(deviations))

    def to_table(self, spark: SparkSession) -> DataFrame:
        """Serialize the scaler to a DataFrame that `from_table` can load."""
        rows = [
            (fit, index, mean, self.deviations[fit][index])
            for fit, means in self.means.items()
            for index, mean in enumerate(means)
        ]
        return create_local_df(
            spark,
            rows,
            f"{FIT_COLUMN} int, feature_no int, mean double, deviation double",
        )

    def transform(self, df: DataFrame) -> DataFrame:
        """Replace ``features`` with their standardized values. Also supports streaming DataFrames."""
        means = lookup_by_fit(self.means, "array<double>")
        deviations = lookup_by_fit(self.deviations, "array<double>")
        scaled = F.transform(
            "features", lambda value, index: (value - means[index]) / deviations[index]
        )
        return with_fit_number(df).withColumn("features", scaled).select(*df.columns)
