"""Array and map literals built as single constant expressions.

``lit`` builds one expression per element, which is slow to send to the JVM and to optimize.
These literals are parsed from JSON once, during constant folding.
"""

from __future__ import annotations

import json
from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F


def constant_array(values: Iterable, element_type: str = "string") -> Column:
    """Build an array literal from ``values``."""
    return F.from_json(F.lit(json.dumps(list(values))), f"array<{element_type}>")


def map_lookup(
    key: Column, mapping: Mapping[str, object], value_type: str = "string"
) -> Column:
    """Return the value for ``key``, or null. Lookup is a linear scan, so keep the mapping small."""
    return F.from_json(F.lit(json.dumps(mapping)), f"map<string,{value_type}>")[key]
