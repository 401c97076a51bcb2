"""Diff two versions of a table that has no primary key."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit

_COPIES_PER_ARRAY = 65_536


def replicate_rows(df: DataFrame, count_expr: str) -> DataFrame:
    """Repeat each row ``count_expr`` (a SQL expression) times by exploding bounded-size arrays."""
    return (
        df.filter(f"{count_expr} > 0")
        .withColumn(
            "owed", expr(f"explode(sequence({count_expr}, 1, -{_COPIES_PER_ARRAY}))")
        )
        .withColumn(
            "copy", expr(f"explode(sequence(1, least(owed, {_COPIES_PER_ARRAY})))")
        )
        .select(df.columns)
    )


def row_difference(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return the differing rows, with ``outcome`` set to 'removed' or 'added'.

    Duplicates are counted and nulls compare equal. Equivalent to ``exceptAll`` in both directions,
    but uses one pass and one shuffle.
    """
    columns = before.columns
    signed_rows = before.withColumn("sign", lit(-1)).unionByName(
        after.withColumn("sign", lit(1))
    )
    changed_rows = replicate_rows(
        signed_rows.groupBy(*columns).agg(F.sum("sign").alias("gain")), "abs(gain)"
    )
    return changed_rows.select(
        *columns, expr("if(gain > 0, 'added', 'removed') AS outcome")
    )
