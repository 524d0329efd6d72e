"""Small helpers for adding columns."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def evaluate_once(df: DataFrame, **expressions: Column) -> DataFrame:
    """Add expensive columns so that downstream filters do not re-evaluate them.

    Predicate pushdown inlines projected expressions into the filter, which would parse the same
    text several times. Spark does not do this for the output of a generator.
    """
    record = F.struct(
        *(expression.alias(name) for name, expression in expressions.items())
    )
    return df.select("*", F.inline(F.array(record)))
