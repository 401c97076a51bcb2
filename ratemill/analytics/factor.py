"""Extract the dominant common factor from daily currency returns using SVD."""

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import array_to_vector
from pyspark.mllib.linalg.distributed import RowMatrix
from pyspark.mllib.util import MLUtils
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_append, array_repeat, col, expr, lag, lit

from ratemill.analytics.returns import compute_daily_returns
from ratemill.operators.ordered import history_window
from ratemill.sources.dataset import Dataset
from ratemill.sources.scratch import materialize

# Requesting several singular values speeds up convergence when the largest are close together.
_NUM_SINGULAR_VALUES = 4


def _as_row_matrix(returns: DataFrame, n_days: int) -> RowMatrix:
    """Build a return matrix with one row per currency, indexed by ``column`` and zero-filled."""
    gap_size = (
        col("column")
        - lag("column", default=-1).over(history_window(time="column"))
        - 1
    )
    padded_return = array_append(array_repeat(lit(0.0), gap_size), col("move"))
    row_vectors = (
        returns.withColumn("piece", padded_return)
        .groupBy("currency")
        .agg(
            expr(
                "flatten(sort_array(collect_list(struct(column, piece))).piece) AS moves"
            )
        )
        .select(
            expr(f"concat(moves, array_repeat(0D, {n_days} - size(moves))) AS moves")
        )
        .select(array_to_vector(col("moves")).alias("moves"))
    )
    return RowMatrix(
        MLUtils.convertVectorColumnsFromML(materialize(row_vectors)), numCols=n_days
    )


def _leading_singular_vector(matrix: RowMatrix) -> np.ndarray:
    """Return the leading right singular vector, a unit vector with one entry per day."""
    return matrix.computeSVD(min(_NUM_SINGULAR_VALUES, matrix.numCols())).V.toArray()[
        :, 0
    ]


def compute_market_factor(daily: DataFrame) -> DataFrame:
    """Compute each currency's ``loading`` on the leading singular vector of the uncentred returns.

    The loadings have unit norm and a non-negative sum. ``explained_share`` is the fraction of the
    total sum of squared returns explained by the factor. The SVD is computed over the day
    dimension, which is bounded by the calendar, while the currency rows stay distributed.
    """
    returns = materialize(compute_daily_returns(daily).filter("move IS NOT NULL"))
    days, total_ss = returns.selectExpr(
        "sort_array(collect_set(day))", "sum(move * move)"
    ).first()
    if not total_ss:
        counts = returns.groupBy("currency").agg(expr("count(*) AS n_returns"))
        return counts.selectExpr(
            "*", "double(NULL) AS loading", "double(NULL) AS explained_share"
        )

    spark = daily.sparkSession
    days = pa.array(days, pa.int32())
    day_index = pa.table(
        {"day": days, "column": pa.array(range(len(days)), pa.int32())}
    )
    matrix = _as_row_matrix(
        returns.join(spark.createDataFrame(day_index), "day"), len(days)
    )
    weights = pa.table({"day": days, "weight": _leading_singular_vector(matrix)})
    scores = materialize(
        returns.join(spark.createDataFrame(weights), "day")
        .groupBy("currency")
        .agg(expr("count(*) AS n_returns"), expr("sum(move * weight) AS score"))
    )
    score_sum, explained_ss = scores.selectExpr(
        "sum(score)", "sum(score * score)"
    ).first()
    signed_norm = explained_ss**0.5 if score_sum >= 0 else -(explained_ss**0.5)
    return scores.select(
        "currency",
        "n_returns",
        (col("score") / signed_norm).alias("loading"),
        lit(explained_ss / total_ss).alias("explained_share"),
    )


def common_market_factor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each currency's loading on the common market factor of daily returns."""
    return compute_market_factor(Dataset(spark, data_dir).daily)
