"""Labelled, left-closed bins."""

from collections.abc import Sequence
from itertools import pairwise

from pyspark.sql import Column
from pyspark.sql import functions as F


def bin_label(
    value: Column, edges: Sequence[float], labels: Sequence[str] | None = None
) -> Column:
    """Return the label of the bin containing `value`, formatted like '[22,25)' by default.

    Returns null if the value is null, below the first edge, or at or above the last edge.
    """
    labels = labels or [f"[{low:g},{high:g})" for low, high in pairwise(edges)]
    result = F.when(value < edges[0], None)
    for high, label in zip(edges[1:], labels, strict=True):
        result = result.when(value < high, label)
    return result
