"""Small input tables of edge cases. All data is synthetic, including the malformed lines and email bodies."""

import math
from datetime import UTC, datetime
from random import Random

from starfold.functions.mail_text import MAIL_FEATURES
from starfold.sources.schemas import WINE_FEATURES

WIDE_ID = 2**62
GUEST, EXACTLY_500, JUST_OVER_500 = 1, 2, 3
BLOCKBUSTER, UNCATALOGUED = 1, 2
NOON = datetime(2023, 5, 1, 12, tzinfo=UTC)

_NULL_AND_NON_FINITE_VALUES = (None, math.nan, math.inf, -math.inf)
_USER_IDS = [*range(4, 40), -5, WIDE_ID]
_MOVIE_IDS = [*range(3, 45), -7, WIDE_ID + 1]


def _make_ratings(rng: Random) -> list[tuple]:
    def make_rating(user_id, movie_id):
        rating = rng.randint(1, 5)
        recent_ts = 1_650_000_000 + rng.randrange(10**6)
        return user_id, movie_id, rating, rng.choice([None, 0, -1, recent_ts])

    rows = [make_rating(GUEST, rng.choice(_MOVIE_IDS)) for _ in range(700)] + [
        (GUEST, 3, 4, 1_650_000_000)
    ] * 300
    rows += [make_rating(EXACTLY_500, rng.choice(_MOVIE_IDS[:9])) for _ in range(500)]
    rows += [
        make_rating(JUST_OVER_500, rng.choice(_MOVIE_IDS[5:15])) for _ in range(499)
    ]
    rows += [
        (JUST_OVER_500, None, 3, 1),
        (JUST_OVER_500, 5, 9, 1),
        (JUST_OVER_500, 5, None, 1),
    ]
    rows += [(EXACTLY_500, 5, None, 1)]
    for user_id in _USER_IDS:
        sampled_ids = rng.sample(_MOVIE_IDS, rng.choice([0, 1, 3, 8, 14, 20]))
        rows += [
            make_rating(user_id, movie_id)
            for movie_id in [BLOCKBUSTER, UNCATALOGUED, UNCATALOGUED, *sampled_ids]
        ]
    rows += (
        [(None, 3, 2, 5)] * 40
        + [(None, None, None, None)] * 2
        + [(4, 3, 0, 5), (4, 3, -1, 5), (50, 3, None, 5)]
    )
    rows += [
        (51, 3, 5, 4_102_444_799),
        (52, 3, 5, 4_102_444_800),
        (52, 60, 1, 1_650_000_000_000),
    ]
    rng.shuffle(rows)
    return rows


def _make_users(rng: Random) -> list[tuple]:
    genders = ["F", "M", "F", "M", "f", "M ", "", "É", None]
    ages = [1, 1, 18, 25, 56, 56, 56, 0, 100, None]
    fixed_rows = [
        (GUEST, "M", 1, 0, "00501"),
        (EXACTLY_500, "F", 1, 10, None),
        (JUST_OVER_500, "F", 1, 10, ""),
    ]
    return fixed_rows + [
        (
            user_id,
            rng.choice(genders),
            rng.choice(ages),
            rng.choice([0, 4, 7, 20, 21, -1, None]),
            "01234",
        )
        for user_id in [*_USER_IDS[3:], 50, 70, 71]
    ]


def _make_movies(rng: Random) -> list[tuple]:
    titles = ["Amélie (2001)", '"Twins": Two ', "twins", "", None]
    genres = ["Drama", "Drama|War|Drama", "", None]
    return [
        (movie_id, rng.choice(titles), rng.choice(genres))
        for movie_id in [BLOCKBUSTER, *_MOVIE_IDS, 90, 91]
    ]


def _make_signups(rng: Random) -> list[tuple]:
    labels = (
        ["Female", "Male", "MALE", None],
        ["Under 18", "25-34", "56+", " 56+"],
        ["Student", "Other", "Farmer"],
    )
    rows = [(signup_id, *map(rng.choice, labels), NOON) for signup_id in range(30)]
    return rows + rows[:1] * 15


def _make_labelled_rows(rng: Random, num_features: int, labels: list) -> list[tuple]:
    rows = [
        (
            row_id,
            0.1,
            *[rng.gauss(label or 0, 1) for _ in range(num_features - 3)],
            row_id % 7,
            1,
            label,
        )
        for row_id, label in enumerate(labels)
    ]
    duplicates = [(WIDE_ID + i, *rows[0][1:]) for i in range(30)]
    return (
        rows
        + duplicates
        + [
            (-i, value, *rows[1][2:])
            for i, value in enumerate(_NULL_AND_NON_FINITE_VALUES, start=1)
        ]
    )


def _make_mail_bodies() -> list[tuple]:
    bodies = [
        None,
        "",
        " \t\r\n",
        "FREE free Free_money freedom 3D 000 0000 $$$!!! (re) [RE];#",
        "maKe İnternet remové 你好 \U0001f600 hp-HPL",
        "you " * 5_000 + "CONFERENCE",
    ]
    rows = [(message_id, NOON, body) for message_id, body in enumerate(bodies)]
    return rows + rows[3:4] * 3


def _make_feed_lines() -> list[tuple]:
    wine = ";".join(["1.5"] * 10)
    mail = ",".join(["0"] * 56)
    lines_by_feed = {
        "ratings": [
            *["1::3::2::1650000000"] * 20,
            *[
                "4::1::005::0",
                "4::3::5::999999999999999999",
                "999::3::1::7",
                "52::60::5::1650000000000",
            ],
            *[
                "",
                " ",
                "1::3::6::1",
                "1::3::0::1",
                "1::3::+2::1",
                "1::3::2",
                "1::3::2::1::",
                "1::3::2::1\x85",
            ],
            *[
                "1::3::2::1\r",
                "1:::3::2::1",
                "1::3::2.0::1",
                "1::3::2::9999999999999999999",
                "²::3::2::1",
            ],
        ],
        "users": [
            *["1::F::1::10::00501", "2::::::::", "3:: m::31::25:::x"],
            *["", "4::F::x::1::2", "5::F::1234567890::1::2"],
        ],
        "movies": [
            *[
                '1::"Amélie": ÿ ::A|B',
                "2::::",
                "3:::T:::G:",
                "4::T\x85\r::G",
                f"5::{'long ' * 20_000}::G",
            ],
            *["6::T", "7::T::G::", "8::T::::G", "x::T::G", ""],
        ],
        "wines": [
            *[f"{wine};0.1;5", f"{wine};-0.123456789012345678;10", f"{wine};7;05"],
            *[f"{wine};7;11", f"{wine};.5;5", ""],
        ],
        "mails": [
            f"{mail},2.5,1",
            f"{mail},-3,0",
            f"{mail},1e3,1",
            f"{mail},2,01",
            f"{mail},,1",
            f"{mail},1",
            "",
        ],
    }
    rows = [
        (feed, f"{feed}.dat", *line)
        for feed, lines in lines_by_feed.items()
        for line in enumerate(lines, start=1)
    ]
    return [
        (line_id, *metadata, text.encode("latin-1"))
        for line_id, (*metadata, text) in enumerate(rows)
    ]


def _make_fold_scores(rng: Random) -> list[tuple]:
    def make_score(model_no):
        return (
            rng.choice(_NULL_AND_NON_FINITE_VALUES)
            if rng.random() < 0.01
            else round(rng.random() + model_no / 5, 1)
        )

    shapes = [(1, 4), (2, 9), (3, 60), (4, 10), (5, 1), (10, 8), (11, 6)]
    rows = [
        (experiment_id, metric, fold, model_no, make_score(model_no))
        for experiment_id, (num_models, num_folds) in enumerate(shapes)
        for metric in ("accuracy", "train_time", "Accuracy")
        for fold in range(1, num_folds + 1)
        for model_no in range(1, num_models + 1)
        if rng.random() > 0.01
    ]
    rows += [
        (20, "accuracy", fold, model_no, 0.1)
        for fold in range(1, 11)
        for model_no in (1, 2, 3)
    ]
    rows += [(21, "accuracy", 1, 1, 0.5), (21, "accuracy", 1, 2, None)]
    rows += [
        (22, "f1", fold, model_no, float(fold == model_no))
        for fold in (1, 2)
        for model_no in (1, 2)
    ]
    return rows + rows[::9]


def _make_tuning_trials(rng: Random) -> list[tuple]:
    hyperparams = [
        None,
        {"k": 20, "sim_options": {"name": "cosine", "user_based": True}},
        {"k": 40, "sim_options": {"name": "pearson", "user_based": False}},
        {"k": 60, "sim_options": {"name": None, "user_based": None}},
        {"n_factors": 50, "lr_all": 0.01},
    ]
    errors = [
        None,
        [],
        [0.9, None],
        [math.nan, 0.9],
        [math.inf],
        [0.1, 0.2, 0.3],
        [0.3, 0.2, 0.1],
        [0.9],
        [1.0, 0.5],
    ]
    rows = [
        (
            search_id,
            candidate_no,
            rng.choice(hyperparams),
            rng.choice(errors),
            rng.choice(errors),
        )
        for search_id, num_candidates in enumerate([120, 12, 6, 1])
        for candidate_no in range(1, num_candidates + 1)
    ]
    return rows + rows[::7]


def _make_label_log(rng: Random) -> list[tuple]:
    runs = [
        ([0, 1, None], [0, 1, None], 150),
        ([3, 5, 6], [5, 6, 10], 40),
        ([0], [0], 5),
        ([None], [1], 3),
    ]
    rows = [
        (run_id, example_no, rng.choice(true_labels), rng.choice(predictions))
        for run_id, (true_labels, predictions, num_examples) in enumerate(runs)
        for example_no in range(num_examples)
    ]
    return rows + rows[::5]


def _make_estimate_log(rng: Random) -> list[tuple]:
    estimates = [
        *_NULL_AND_NON_FINITE_VALUES,
        -0.5,
        7.0,
        3.999,
        *[4.0, 4.5, 2.5, 4.2] * 5,
    ]
    pairs = [(GUEST, movie_id) for movie_id in [UNCATALOGUED, *_MOVIE_IDS]]
    for user_id in _USER_IDS[-12:]:
        pairs += [
            (user_id, movie_id)
            for movie_id in rng.sample(_MOVIE_IDS, rng.randint(1, 14))
        ]
    ratings = [1, 2, 3, 4, 5] * 4 + [None, 0]
    rows = [
        (
            *pair,
            model,
            rng.choice(ratings),
            3.5 if model == "flat" else rng.choice(estimates),
        )
        for pair in pairs
        for model in ("alder", "birch", "flat", "Zelkova")
        if rng.random() > 0.03
    ]
    return rows + rows[::6]


def make_edge_case_tables() -> dict[str, list[tuple]]:
    """Return edge-case rows for every input table, keyed by table name."""
    rng = Random(7)
    return {
        "ratings": _make_ratings(rng),
        "users": _make_users(rng),
        "movies": _make_movies(rng),
        "signups": _make_signups(rng),
        "wines": _make_labelled_rows(
            rng,
            len(WINE_FEATURES),
            [5] * 12 + [6] * 70 + [7] * 12 + [3, 3, 3, 9, None, None],
        ),
        "mails": _make_labelled_rows(
            rng, len(MAIL_FEATURES), [0] * 30 + [1] * 25 + [2, None]
        ),
        "mail_bodies": _make_mail_bodies(),
        "feed_lines": _make_feed_lines(),
        "fold_scores": _make_fold_scores(rng),
        "tuning_trials": _make_tuning_trials(rng),
        "label_log": _make_label_log(rng),
        "estimate_log": _make_estimate_log(rng),
    }
