"""Array constants and array aggregates."""

import json
from collections.abc import Iterable

from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column
from pyspark.sql.functions import col, from_json, lit


def constant_array(values: Iterable[str | float], element_type: str) -> Column:
    """Build a constant array from a single JSON literal. ``lit`` on a list would make one JVM call per element."""
    return from_json(lit(json.dumps(list(values))), f"array<{element_type}>")


def sum_arrays(column: str) -> Column:
    """Sum equal-length arrays element-wise across rows, with partial aggregation before the shuffle."""
    return vector_to_array(Summarizer.sum(array_to_vector(col(column)))).alias(column)
