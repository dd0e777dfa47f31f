"""Forecast weekly units ordered per category."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    date_add,
    datediff,
    floor,
    greatest,
    lit,
    posexplode,
    sort_array,
)

from cartloom.distributed.joins import skew_join
from cartloom.functions.dates import utc_date, utc_midnight
from cartloom.functions.rules import sum_where
from cartloom.learning.order_features import as_of
from cartloom.operators.reports import ordered_items
from cartloom.operators.search import category_links
from cartloom.sources.scratch import checkpoint
from cartloom.sources.shop import Shop

_LEVEL_WEEKS = 8
_WEEKS_PER_YEAR = 52
# Weekly item count at which the category's seasonal index and the shop-wide index get equal weight.
_PRIOR_ITEMS = 200
# Exponent that damps the seasonal index, since a single prior year is weak evidence of seasonality.
_SEASON_DAMPING = 0.5


def forecast_category_demand(shop: Shop, cutoff: date, n_weeks: int = 4) -> DataFrame:
    """Return (category_id, week, actual_units, forecast_units) for ``n_weeks`` weeks starting at the cut-off.

    The level is the median of the last eight weeks, which is robust to a single bulk order. It is scaled by a seasonal
    index derived from order item counts in the same weeks a year earlier, if the shop has enough history.
    """
    history = checkpoint(_aggregate_weekly_history(shop, cutoff, n_weeks))
    shop_baseline, *shop_weekly_items = history.agg(
        F.sum("base_items"),
        *[F.sum(col("season_items")[weeks_ahead]) for weeks_ahead in range(n_weeks)],
    ).first()
    has_enough_history = not as_of(
        shop, cutoff - timedelta(weeks=_WEEKS_PER_YEAR + _LEVEL_WEEKS)
    ).shop_orders.isEmpty()

    weeks_ahead = col("weeks_ahead")
    seasonal_index = lit(1.0)
    if shop_baseline and has_enough_history:
        shop_seasonal_index = lit(
            [n_items / shop_baseline for n_items in shop_weekly_items]
        )[weeks_ahead]
        seasonal_index = (
            col("season_items")[weeks_ahead] + _PRIOR_ITEMS * shop_seasonal_index
        ) / (col("base_items") + _PRIOR_ITEMS)
    sorted_units = sort_array("recent_units")
    level = greatest(
        (sorted_units[(_LEVEL_WEEKS - 1) // 2] + sorted_units[_LEVEL_WEEKS // 2]) / 2,
        lit(0.0),
    )
    return history.select(
        "*", posexplode("coming_units").alias("weeks_ahead", "actual_units")
    ).select(
        "category_id",
        date_add(lit(cutoff), 7 * weeks_ahead).alias("week"),
        "actual_units",
        (level * seasonal_index**_SEASON_DAMPING).alias("forecast_units"),
    )


def _aggregate_weekly_history(shop: Shop, cutoff: date, n_weeks: int) -> DataFrame:
    """Aggregate the weekly forecast inputs into one row per category. Week 0 starts at the cut-off."""
    history_start = utc_midnight(
        cutoff - timedelta(weeks=_WEEKS_PER_YEAR + _LEVEL_WEEKS)
    )
    weekly_by_product = (
        ordered_items(as_of(shop, cutoff + timedelta(weeks=n_weeks)))
        .where(col("created_at") >= history_start)
        .groupBy(
            "product_id",
            floor(datediff(utc_date("created_at"), lit(cutoff)) / 7).alias("week_no"),
        )
        .agg(F.sum("quantity").alias("units"), count("*").alias("n_items"))
    )
    weekly_by_category = (
        skew_join(weekly_by_product, category_links(shop), "product_id")
        .groupBy("category_id", "week_no")
        .agg(F.sum("units").alias("units"), F.sum("n_items").alias("n_items"))
    )

    def sum_by_week(metric: str, first_week: int, length: int) -> Column:
        return array(
            *[
                sum_where(col("week_no") == first_week + offset, metric)
                for offset in range(length)
            ]
        )

    return (
        shop.categories.join(weekly_by_category, "category_id", "left")
        .groupBy("category_id")
        .agg(
            sum_by_week("units", -_LEVEL_WEEKS, _LEVEL_WEEKS).alias("recent_units"),
            sum_by_week("units", 0, n_weeks).alias("coming_units"),
            (
                sum_where(col("week_no") < -_WEEKS_PER_YEAR, "n_items") / _LEVEL_WEEKS
            ).alias("base_items"),
            sum_by_week("n_items", -_WEEKS_PER_YEAR, n_weeks).alias("season_items"),
        )
    )
