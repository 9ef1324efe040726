"""Helpers for embedding small Python values as literal columns."""

import json
from collections.abc import Mapping
from typing import Any

from pyspark.sql import Column
from pyspark.sql.functions import from_json, lit, map_from_arrays, try_element_at


def nested_literal(value: Any, data_type: str) -> Column:
    """Build a nested value as a single constant-folded literal rather than one expression per element."""
    return from_json(lit(json.dumps(value)), data_type)


def translate(key: Column, mapping: Mapping, key_type: str, value_type: str) -> Column:
    """Look up ``key`` in ``mapping``, returning null if it is missing."""
    keys = nested_literal(list(mapping), f"array<{key_type}>")
    values = nested_literal(list(mapping.values()), f"array<{value_type}>")
    return try_element_at(map_from_arrays(keys, values), key)
