"""Array literals sent to the JVM in a single call, whereas ``lit`` makes one call per element."""

from __future__ import annotations

import json
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F


def array_literal(values: Iterable, element_type: str) -> Column:
    """Build an array literal, which may be large or empty. Catalyst constant-folds the JSON parsing."""
    return F.from_json(F.lit(json.dumps(list(values))), f"array<{element_type}>")
