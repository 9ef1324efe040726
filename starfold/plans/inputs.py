"""Input readers and train/test splits shared across jobs."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, col, isnotnull, lit, transform, when

from starfold.functions.mail_text import MAIL_FEATURES
from starfold.functions.numeric import all_finite
from starfold.functions.seeded import DEFAULT_SEED
from starfold.operators.ratings import USER_MOVIE_KEYS, is_valid_rating
from starfold.operators.skew import with_copies
from starfold.operators.splits import (
    TRAIN,
    TRAIN_FRACTION,
    Split,
    filter_split,
    split_per_user,
)
from starfold.sources.schemas import WINE_FEATURES
from starfold.sources.storage import TableStore
from starfold.sources.tables import read_table

# Above this many features, whole-stage codegen produces a method too large for the JVM to compile.
_FUSED_FEATURES = 32


def read_valid_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read ratings with non-null user and movie IDs and an in-range rating value."""
    return read_table(spark, data_dir, "ratings").filter(is_valid_rating())


def read_counted_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read valid ratings with ``copies`` set to 1, leaving duplicates uncollapsed to avoid a shuffle."""
    return with_copies(
        read_valid_ratings(spark, data_dir).select(*USER_MOVIE_KEYS, "rating")
    )


def read_training_ratings(
    spark: SparkSession,
    data_dir: str,
    train_fraction: float = TRAIN_FRACTION,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Read the training ratings with their ``copies`` counts, for jobs that scan them only once."""
    return filter_split(
        split_per_user(read_valid_ratings(spark, data_dir), train_fraction, seed), TRAIN
    )


def read_rating_split(
    spark: SparkSession,
    data_dir: str,
    train_fraction: float = TRAIN_FRACTION,
    seed: int = DEFAULT_SEED,
) -> Split:
    """Read the train/test split, with ``copies`` counts, used to compare all recommenders."""
    return Split.of(
        split_per_user(read_valid_ratings(spark, data_dir), train_fraction, seed)
    )


@dataclass(frozen=True)
class LabelledTable:
    """Maps a labelled table to the ``row_id``, ``features`` and ``label`` schema that operators expect."""

    name: str
    id_column: str
    features: Sequence[str]
    label_column: str
    labels: Sequence[int] | None = None

    def rows(
        self,
        spark: SparkSession,
        data_dir: str,
        quarantine_store: TableStore | None = None,
    ) -> DataFrame:
        """Read all rows of the table, assembling the feature columns into one array."""
        features = array(*self.features).cast("array<double>")
        if len(self.features) > _FUSED_FEATURES:
            # A higher-order function opts this step out of whole-stage codegen, so it compiles to smaller methods.
            features = transform(array(features), lambda values: values)[0]
        return read_table(spark, data_dir, self.name, quarantine_store).select(
            col(self.id_column).alias("row_id"),
            col(self.label_column).alias("label"),
            features.alias("features"),
        )

    def fault(self) -> Column:
        """Return a column with the reason a row is invalid for training, or null for valid rows."""
        has_valid_label = isnotnull("label") & (
            col("label").isin(*self.labels) if self.labels else lit(True)
        )
        return when(~has_valid_label, "no valid label").when(
            ~all_finite("features"), "missing feature"
        )

    def usable(self, df: DataFrame) -> DataFrame:
        """Filter to rows with a valid label and only finite features."""
        return df.filter(self.fault().isNull())

    def unusable(self, df: DataFrame) -> DataFrame:
        """Return invalid rows with a ``reason`` column and the source table's ID and label column names."""
        return self.named(df.withColumn("reason", self.fault()).dropna(subset="reason"))

    def examples(self, spark: SparkSession, data_dir: str) -> DataFrame:
        """Read the table's valid rows."""
        return self.usable(self.rows(spark, data_dir))

    def named(self, df: DataFrame) -> DataFrame:
        """Rename ``row_id`` and ``label`` back to their source column names."""
        return df.withColumnsRenamed(
            {"row_id": self.id_column, "label": self.label_column}
        )


WINES = LabelledTable("wines", "sample_id", WINE_FEATURES, "quality")
MAILS = LabelledTable("mails", "mail_id", MAIL_FEATURES, "is_spam", labels=(0, 1))
