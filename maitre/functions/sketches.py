"""Mergeable sketches for approximate distinct counts.

A theta sketch keeps the smallest hashes of its values. Its estimate therefore depends only on the
set of values, not on ordering, duplicates or partitioning, and it is exact at low cardinality.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union_agg,
)

# 2**13 hashes give a standard error of about 1.1 percent.
_LOG_SIZE = 13


def distinct_sketch(column: str) -> Column:
    """Aggregate a group's values into a sketch."""
    return theta_sketch_agg(column, _LOG_SIZE)


def merged_sketch(column: str) -> Column:
    """Union a group's sketches into a single sketch."""
    return theta_union_agg(column, _LOG_SIZE)


def distinct_estimate(sketch: Column) -> Column:
    """Estimate the number of distinct values in a sketch."""
    return theta_sketch_estimate(sketch)
