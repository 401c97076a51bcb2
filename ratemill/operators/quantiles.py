"""Approximate quantiles using a mergeable sketch, which avoids sorting each group."""

from pyspark.sql import Column
from pyspark.sql.functions import percentile_approx

# The rank error is at most 1 / ACCURACY of the group's row count.
ACCURACY = 2000


def approximate_quantiles(value_col: str, **probabilities: float) -> list[Column]:
    """Return one quantile aggregate per entry in ``probabilities``, aliased to its keyword.

    All quantiles come from a single sketch and are values that occur in the data.
    """
    quantiles = percentile_approx(value_col, list(probabilities.values()), ACCURACY)
    return [quantiles[index].alias(name) for index, name in enumerate(probabilities)]
