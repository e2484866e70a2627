"""Mergeable HyperLogLog sketches for distinct counts: at most 16 KB each, with a standard error of 0.8%."""

from pyspark.sql import Column
from pyspark.sql import functions as F

_LOG2_REGISTERS = 14


def distinct_sketch(value: Column | str) -> Column:
    """Aggregate function: build a sketch of the non-null values.

    Values are hashed first, so any data type is supported and empty strings are counted.
    """
    return F.hll_sketch_agg(
        F.when(F.isnotnull(value), F.xxhash64(value)), _LOG2_REGISTERS
    )


def distinct_estimate(sketch: Column, other: Column | None = None) -> Column:
    """Estimate the distinct count of a sketch, or of its union with `other` if provided.

    A sketch's estimate may depend on insertion order. Merging the sketch with itself makes the estimate depend
    only on the set of values.
    """
    if other is not None:
        # An empty sketch may have fewer registers, so merging with it would reduce accuracy.
        sketch = F.when(
            F.hll_sketch_estimate(other) > 0, F.hll_union(sketch, other)
        ).otherwise(sketch)
    return F.hll_sketch_estimate(F.hll_union(sketch, sketch))
