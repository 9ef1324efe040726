"""Streaming jobs that score incoming rows with a persisted model.

The first run trains and saves the model, and later runs with the same output directory load it.
Deduplication state never expires, so duplicates are dropped no matter how late they arrive.
"""

from pyspark.sql import DataFrame, SparkSession

from starfold.functions.mail_text import with_text_features
from starfold.operators.classification import Preparation, ScaledModel
from starfold.operators.segments import ColdStartModel
from starfold.operators.skew import deduplicate_by_key
from starfold.plans.cold_start import train_cold_start
from starfold.plans.inputs import MAILS
from starfold.plans.spam import SPAM_REGRESSION, spam_probability
from starfold.sources.storage import TableStore
from starfold.streaming.sinks import Intake


def stream_signup_recommendations(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    intake: Intake = Intake(),
) -> DataFrame:
    """Recommend movies once per incoming sign-up, based on the nearest demographic segment."""
    store = TableStore(spark, output_dir)
    signups = deduplicate_by_key(intake.read(spark, data_dir, "signups"), "signup_id")
    if not ColdStartModel.is_stored(store):
        train_cold_start(spark, data_dir, store)
    recommendations = (
        ColdStartModel.load(store)
        .recommend(signups)
        .select("signup_id", "encodable", "segment", "movie_ids")
    )
    return intake.append_to_files(recommendations, store, "signup_recommendations")


def stream_spam_scoring(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    intake: Intake = Intake(),
) -> DataFrame:
    """Write one spam prediction per incoming email, using logistic regression trained on all valid emails."""
    store = TableStore(spark, output_dir)
    mails = with_text_features(intake.read(spark, data_dir, "mail_bodies")).select(
        "message_id", "features"
    )
    if not ScaledModel.is_stored(store):
        Preparation().fit(SPAM_REGRESSION, MAILS.examples(spark, data_dir)).save(store)
    predictions = (
        ScaledModel.load(store)
        .predict(mails)
        .select("message_id", "predicted", spam_probability())
    )
    # Deduplicate after scoring to shuffle small prediction rows instead of full message bodies.
    return intake.append_to_files(
        deduplicate_by_key(predictions, "message_id"), store, "spam_verdicts"
    )
