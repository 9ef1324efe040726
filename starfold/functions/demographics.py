"""Mappings between user profile codes and human-readable labels."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql.functions import array, coalesce, col

from starfold.functions.literals import translate

# Numeric encoding of profile genders, used for clustering.
GENDER_CODES = {"F": 0, "M": 1}

# Profile age code -> age band.
AGE_LABELS = {
    1: "Under 18",
    18: "18-24",
    25: "25-34",
    35: "35-44",
    45: "45-49",
    50: "50-55",
    56: "56+",
}
MIN_AGE_CODE = min(AGE_LABELS)
MAX_AGE_CODE = max(AGE_LABELS)

# Profile occupation code -> occupation name.
OCCUPATION_LABELS = {
    0: "other",
    1: "academic/educator",
    2: "artist",
    3: "clerical/admin",
    4: "college/grad student",
    5: "customer service",
    6: "doctor/health care",
    7: "executive/managerial",
    8: "farmer",
    9: "homemaker",
    10: "K-12 student",
    11: "lawyer",
    12: "programmer",
    13: "retired",
    14: "sales/marketing",
    15: "scientist",
    16: "self-employed",
    17: "technician/engineer",
    18: "tradesman/craftsman",
    19: "unemployed",
    20: "writer",
}

# Sign-up form option -> profile code.
FORM_GENDERS = {"Female": 0, "Male": 1}
FORM_AGE_BANDS = {label: code for code, label in AGE_LABELS.items()}
FORM_OCCUPATIONS = {
    "Student": 4,
    "Academic/Educator": 1,
    "Executive/Manager": 7,
    "Writer/Artist": 20,
    "Programmer/Engineer": 12,
    "Other": 0,
}


def decode(column: str, labels: Mapping[int, str]) -> Column:
    """Map codes to labels. Unknown codes are cast to strings, and nulls are preserved."""
    code = col(column)
    return coalesce(translate(code, labels, "int", "string"), code.cast("string"))


def encode(column: str, codes: Mapping[str, int]) -> Column:
    """Map labels to codes, returning null if there is no exact match."""
    return translate(col(column), codes, "string", "int")


def build_profile_label_columns() -> dict[str, Column]:
    """Build the ``age_label`` and ``occupation_label`` columns for a user profile."""
    return {
        "age_label": decode("age", AGE_LABELS),
        "occupation_label": decode("occupation", OCCUPATION_LABELS),
    }


def one_hot_encode(column: str, categories: Sequence) -> Column:
    """One-hot encode a column over ``categories``. Null and unknown values produce all zeros."""
    return array(
        *[col(column).eqNullSafe(category).cast("int") for category in categories]
    )
