"""Transit time and order volume models, fitted by aggregation. Sums are exact, so predictions are deterministic."""

from __future__ import annotations

from collections.abc import Iterable
from datetime import date, datetime

from pyspark.sql import DataFrame

from tallyhouse.frames import alias_exprs
from tallyhouse.functions.sql import literal
from tallyhouse.functions.times import DAY, SECOND, elapsed, micros_between
from tallyhouse.operators.fulfilment import orders_per_day
from tallyhouse.operators.skew import join_parent
from tallyhouse.scratch import stage

# Shrinkage pseudo-counts: each effect is estimated as if it had this many extra observations with zero effect.
_CARRIER_PRIOR = 2
_CALENDAR_PRIOR = 40
_WEEKDAY_PRIOR = 30
_GROWTH_PRIOR = 30

_WEEKDAY_ALIGNED_YEAR_DAYS = 364
_MAX_SMOOTHING_DAYS = 14


def predict_transit_days(shipments: DataFrame, training_cutoff: datetime) -> DataFrame:
    """Predict transit days for shipments sent at or after ``training_cutoff``, training on those delivered before it.

    The prediction is the carrier's mean plus additive effects for the shipping weekday and month. Unseen carriers
    fall back to the overall mean. The prediction is null if there is no training data.
    """
    cutoff_sql = literal(training_cutoff)
    shipment_features = stage(
        shipments.filter("shipped_at IS NOT NULL").selectExpr(
            "shipment_id",
            "carrier",
            "shipped_at",
            "IF(delivered_at >= shipped_at, delivered_at, NULL) AS delivered_at",
            "weekday(shipped_at) AS weekday",
            "month(shipped_at) - 1 AS month",
        )
    ).rows
    transit_seconds = f"{micros_between('shipped_at', 'delivered_at')} DIV 1000000"
    training_stats = stage(
        shipment_features.filter(f"delivered_at < {cutoff_sql}")
        .groupBy("carrier", "weekday", "month")
        .agg(*alias_exprs(trips="count(*)", seconds=f"sum({transit_seconds})"))
    ).rows

    overall_mean = training_stats.selectExpr("sum(seconds) / sum(trips)").scalar()
    carrier_means = (
        training_stats.groupBy("carrier")
        .agg(*alias_exprs(trips="sum(trips)", seconds="sum(seconds)"))
        .withColumn("overall", overall_mean)
        .selectExpr(
            "carrier",
            f"(seconds + {_CARRIER_PRIOR} * overall) / (trips + {_CARRIER_PRIOR}) AS mean",
        )
    )

    def with_baseline(df: DataFrame) -> DataFrame:
        joined = join_parent(df, carrier_means, "carrier").withColumn(
            "overall", overall_mean
        )
        return joined.selectExpr("*", "coalesce(mean, overall) AS baseline")

    def build_effects_sql(column: str, num_levels: int) -> str:
        residual = "CAST(seconds - trips * baseline AS BIGINT)"
        return _array_sql(
            f"sum(IF({column} = {n}, {residual}, 0)) / (sum(IF({column} = {n}, trips, 0)) + {_CALENDAR_PRIOR})"
            for n in range(num_levels)
        )

    calendar_effects = with_baseline(training_stats).selectExpr(
        f"struct({build_effects_sql('weekday', 7)} AS weekdays, {build_effects_sql('month', 12)} AS months)"
    )
    predicted_days = f"(baseline + calendar.weekdays[weekday] + calendar.months[month]) / {DAY // SECOND}"
    return (
        with_baseline(shipment_features.filter(f"shipped_at >= {cutoff_sql}"))
        .withColumn("calendar", calendar_effects.scalar())
        .selectExpr(
            "shipment_id",
            "carrier",
            f"{elapsed('shipped_at', 'delivered_at', DAY)} AS actual_days",
            f"IF(baseline IS NULL, NULL, greatest({predicted_days}, 0)) AS predicted_days",
        )
    )


def forecast_daily_orders(
    orders: DataFrame, first_day: date, last_training_day: date, last_day: date
) -> DataFrame:
    """Return actual and predicted order counts for each day after the training period, through ``last_day``.

    Daily orders are modelled as the product of trend, weekday effect and seasonality. The trend is linear, with
    its slope estimated from year-over-year growth. Seasonality is the residual factor around the same date in
    earlier years, smoothed over a window that widens as order volume falls. Every step after the first
    aggregation operates on one row per day.
    """
    num_training_days = (last_training_day - first_day).days + 1
    date_spine = orders.sparkSession.range(
        (last_day - first_day).days + 1, numPartitions=1
    ).selectExpr(
        "id AS day_no", f"date_add({literal(first_day)}, CAST(id AS INT)) AS order_day"
    )
    daily_orders = stage(
        date_spine.join(orders_per_day(orders), "order_day", "left").selectExpr(
            "day_no",
            "order_day",
            "coalesce(order_count, 0) AS orders",
            "weekday(order_day) AS weekday",
            "dayofyear(make_date(2000, month(order_day), day(order_day))) % 366 AS date_in_year",
        )
    ).rows
    is_training_day = f"day_no < {num_training_days}"

    base_orders = (
        f"IF(day_no < {num_training_days - _WEEKDAY_ALIGNED_YEAR_DAYS}, orders, 0)"
    )
    next_year_orders = f"IF(day_no >= {_WEEKDAY_ALIGNED_YEAR_DAYS}, orders, 0)"
    weekday_factors = _array_sql(
        f"(sum(IF(weekday = {n}, orders, 0)) + {_WEEKDAY_PRIOR})"
        f" / (count_if(weekday = {n}) * avg(orders) + {_WEEKDAY_PRIOR})"
        for n in range(7)
    )
    model_params = daily_orders.filter(is_training_day).selectExpr(
        f"""struct(
            (sum({next_year_orders}) + {_GROWTH_PRIOR}) / (sum({base_orders}) + {_GROWTH_PRIOR}) - 1 AS growth,
            coalesce(try_divide(sum({base_orders} * day_no), sum({base_orders})), 0) AS anchor,
            {weekday_factors} AS weekdays,
            CAST(ceil({_MAX_SMOOTHING_DAYS} / pow(greatest(avg(orders), 1), 0.25)) AS INT) AS reach)"""
    )
    trend = f"greatest(1 + fit.growth * (day_no - fit.anchor) / {_WEEKDAY_ALIGNED_YEAR_DAYS}, 0.05)"
    daily_levels = daily_orders.withColumn("fit", model_params.scalar()).selectExpr(
        "*", f"CAST({trend} * fit.weekdays[weekday] AS DECIMAL(24, 9)) AS level"
    )

    weight = "(fit.reach + 1 - abs(distance))"
    seasonal_factors = (
        daily_levels.filter(is_training_day)
        .selectExpr("*", "explode(sequence(-fit.reach, fit.reach)) AS distance")
        .groupBy(*alias_exprs(date_in_year="pmod(date_in_year + distance, 366)"))
        .agg(
            *alias_exprs(
                season=f"try_divide(sum({weight} * orders), double(sum({weight} * level)))"
            )
        )
    )
    overall_factor = (
        daily_levels.filter(is_training_day)
        .selectExpr("try_divide(sum(orders), double(sum(level)))")
        .scalar()
    )
    return (
        daily_levels.filter(f"NOT {is_training_day}")
        .join(seasonal_factors, "date_in_year", "left")
        .withColumn("all_year", overall_factor)
        .selectExpr(
            "order_day",
            "orders AS actual_orders",
            "level * coalesce(season, all_year) AS predicted_orders",
        )
    )


def _array_sql(elements: Iterable[str]) -> str:
    return f"array({', '.join(elements)})"
