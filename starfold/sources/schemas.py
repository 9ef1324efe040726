"""Schema definitions for all input tables."""

from starfold.functions.mail_text import MAIL_FEATURES

MIN_RATING = 1
MAX_RATING = 5

# Physicochemical wine measurements, in feature vector order.
WINE_FEATURES = (
    "fixed_acidity",
    "volatile_acidity",
    "citric_acid",
    "residual_sugar",
    "chlorides",
    "free_sulfur_dioxide",
    "total_sulfur_dioxide",
    "density",
    "ph",
    "sulphates",
    "alcohol",
)

_INTEGER_MAIL_FEATURES = ("capital_run_length_longest", "capital_run_length_total")
_WINE_COLUMNS_DDL = ", ".join(f"{name} double" for name in WINE_FEATURES)
_MAIL_COLUMNS_DDL = ", ".join(
    f"{name} {'int' if name in _INTEGER_MAIL_FEATURES else 'double'}"
    for name in MAIL_FEATURES
)

SCHEMAS = {
    "ratings": "user_id bigint, movie_id bigint, rating int, ts bigint",
    "users": "user_id bigint, gender string, age int, occupation int, zip_code string",
    "movies": "movie_id bigint, title string, genres string",
    "signups": "signup_id bigint, gender string, age_band string, occupation string, signed_up_at timestamp",
    "wines": f"sample_id bigint, {_WINE_COLUMNS_DDL}, quality int",
    "mails": f"mail_id bigint, {_MAIL_COLUMNS_DDL}, is_spam int",
    "mail_bodies": "message_id bigint, received_at timestamp, body string",
    "feed_lines": "line_id bigint, feed string, file_name string, line_no int, line_bytes binary",
    "fold_scores": "experiment_id bigint, metric string, fold int, model_no int, score double",
    "tuning_trials": (
        "search_id bigint, candidate_no int, "
        "params struct<k: int, sim_options: struct<name: string, user_based: boolean>, "
        "n_factors: int, lr_all: double>, "
        "fold_rmse array<double>, fit_seconds array<double>"
    ),
    "label_log": "run_id bigint, example_no int, truth int, predicted int",
    "estimate_log": "user_id bigint, movie_id bigint, model string, rating int, estimate double",
}
