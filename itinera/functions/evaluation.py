"""Avoid repeated evaluation of expensive expressions."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def evaluate_once(*columns: Column) -> Column:
    """Project columns through a generator so that downstream filters do not recompute them.

    Predicate pushdown inlines projected expressions into the filter, which would evaluate them once
    per reference. Spark does not push filters below a generator.
    """
    return F.inline(F.array(F.struct(*columns)))
