"""Helpers to avoid repeated evaluation of expressions."""

from pyspark.sql import Column
from pyspark.sql.functions import array, explode


def evaluate_once(expr: Column) -> Column:
    """Wrap an expensive expression as a standalone column that is evaluated once per row.

    Predicate pushdown inlines the expression of every column a filter references. The optimizer never inlines through
    a generator, so a filter on this column is not pushed down.
    """
    return explode(array(expr))
