"""Cluster currencies into blocs: connected components of highly correlated daily returns.

The correlation matrix is split into square tiles, each computed by matrix multiplication in one
task. A task emits one row per currency rather than per pair, with its edge count and the lowest
currency code in its tile-local component. A global connected components step merges the results.
"""

from math import ceil

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    expr,
    greatest,
    least,
    lit,
    pmod,
    size,
    xxhash64,
)

from ratemill.analytics.returns import compute_daily_returns
from ratemill.operators.components import component_roots
from ratemill.sources.dataset import Dataset
from ratemill.sources.scratch import materialize

MIN_CORRELATION = 0.9
MIN_COMMON_DAYS = 5
TILE_SIZE = 512
# Variance below this fraction of the mean square is treated as rounding error on constant returns.
_EPSILON = 1e-12


def _build_return_matrix(series_pdf: pd.DataFrame) -> np.ndarray:
    """Build a currency-by-day return matrix over all observed days, with NaN for missing values."""
    days, col_idx = np.unique(
        np.concatenate(series_pdf["days"].tolist()), return_inverse=True
    )
    row_idx = np.repeat(np.arange(len(series_pdf)), series_pdf["days"].map(len))
    matrix = np.full((len(series_pdf), len(days)), np.nan)
    matrix[row_idx, col_idx] = np.concatenate(series_pdf["moves"].tolist())
    return matrix


def _links(left: np.ndarray, right: np.ndarray, threshold: float) -> np.ndarray:
    """Return a mask of row pairs whose correlation over common days is at least ``threshold``."""
    has_x = np.isfinite(left).astype(float)
    has_y = np.isfinite(right).astype(float).T
    x, y = np.nan_to_num(left), np.nan_to_num(right).T
    n = has_x @ has_y
    sum_x = x @ has_y
    sum_y = has_x @ y
    n_sum_xx = n * (x**2 @ has_y)
    n_sum_yy = n * (has_x @ y**2)
    scaled_var_x = n_sum_xx - sum_x**2
    scaled_var_y = n_sum_yy - sum_y**2
    has_variance = (scaled_var_x > _EPSILON * n_sum_xx) & (
        scaled_var_y > _EPSILON * n_sum_yy
    )
    is_correlated = n * (x @ y) - sum_x * sum_y >= threshold * np.sqrt(
        np.abs(scaled_var_x * scaled_var_y)
    )
    return (n >= MIN_COMMON_DAYS) & has_variance & is_correlated


def _find_tile_components(
    tile: tuple[int, int], series_pdf: pd.DataFrame, threshold: float
) -> pd.DataFrame:
    series_pdf = series_pdf.sort_values("currency")
    codes = series_pdf["currency"].to_numpy()
    matrix = _build_return_matrix(series_pdf)
    row_idx, col_idx = (
        np.flatnonzero(series_pdf["stripe"] == stripe) for stripe in tile
    )
    adjacency = np.zeros((len(codes), len(codes)), bool)
    adjacency[np.ix_(row_idx, col_idx)] = _links(
        matrix[row_idx], matrix[col_idx], threshold
    )
    adjacency |= adjacency.T
    np.fill_diagonal(adjacency, False)

    labels, prev_labels = np.arange(len(codes)), None
    while not np.array_equal(labels, prev_labels):
        prev_labels = labels
        labels = labels[np.where(adjacency, labels, labels[:, None]).min(axis=1)]
    n_links = adjacency.sum(axis=1)
    return pd.DataFrame(
        {"currency": codes, "reaches": codes[labels], "n_links": n_links}
    )


def cluster_by_correlation(
    daily: DataFrame, threshold: float = MIN_CORRELATION, tile_size: int = TILE_SIZE
) -> DataFrame:
    """Return each currency's ``bloc`` (its cluster's lowest code), bloc size and edge count."""
    return_series = materialize(
        compute_daily_returns(daily)
        .groupBy("currency")
        .agg(expr("collect_list(if(move IS NULL, NULL, struct(day, move))) AS returns"))
        .selectExpr("currency", "returns.day AS days", "returns.move AS moves")
    )
    eligible_series = return_series.where(size("days") >= MIN_COMMON_DAYS)
    n_stripes = max(1, ceil(eligible_series.count() / tile_size))
    tile_components = materialize(
        eligible_series.withColumn("stripe", pmod(xxhash64("currency"), lit(n_stripes)))
        .withColumn("other", expr(f"explode(sequence(0, {n_stripes - 1}))"))
        .groupBy(least("stripe", "other"), greatest("stripe", "other"))
        .applyInPandas(
            lambda tile, pdf: _find_tile_components(tile, pdf, threshold),
            "currency string, reaches string, n_links bigint",
        )
    )
    roots = component_roots(tile_components.select("currency", "reaches")).toDF(
        "currency", "bloc"
    )
    non_root_counts = roots.groupBy("bloc").agg(expr("count(*) AS n_followers"))
    link_counts = tile_components.groupBy("currency").agg(
        F.sum("n_links").alias("n_links")
    )
    return (
        return_series.select("currency")
        .join(link_counts, "currency", "left")
        .join(roots, "currency", "left")
        .withColumn("bloc", coalesce("bloc", "currency"))
        .join(non_root_counts, "bloc", "left")
        .selectExpr(
            "currency",
            "bloc",
            "coalesce(n_followers, 0) + 1 AS bloc_size",
            "coalesce(n_links, 0) AS n_links",
        )
    )


def currency_blocs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find clusters of correlated currencies, in which separate trades share one risk exposure."""
    return cluster_by_correlation(Dataset(spark, data_dir).daily)
