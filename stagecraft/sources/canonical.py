"""One text for every JSON value, however it is written.

This module imports nothing from the package so that it can be shipped to
executors by value.
"""

from __future__ import annotations

import json
import sys
from decimal import Decimal

import pandas as pd
from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])


def canonical(text: str | None) -> str | None:
    """The value with sorted keys and numbers by value: 1e7, 10000000 and 10000000.0 are one."""
    if text is None:
        return None

    def write(value: object) -> str:
        if isinstance(value, dict):
            return "{" + ",".join(f"{json.dumps(key)}:{write(value[key])}" for key in sorted(value)) + "}"
        if isinstance(value, list):
            return "[" + ",".join(map(write, value)) + "]"
        if isinstance(value, Decimal):
            sign, digits, exponent = value.as_tuple()
            plain = "".join(map(str, digits)).rstrip("0")
            return f"{'-' if sign else ''}{plain}e{exponent + len(digits) - len(plain)}" if plain else "0"
        return json.dumps(value)

    return write(json.loads(text, parse_int=Decimal, parse_float=Decimal))


def canonical_series(texts: pd.Series) -> pd.Series:
    return texts.map(canonical)
