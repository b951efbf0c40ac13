"""Revenue reports over silver tables.

An item is *sold* if its order exists and is neither cancelled nor returned. Revenue is quantity times the price
paid, summed with exact decimal arithmetic. Items are pre-aggregated before joins wherever the report allows it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.frames import alias_exprs
from tallyhouse.functions.keys import UNKNOWN_ID, UNKNOWN_TEXT, in_calendar
from tallyhouse.functions.sql import literal, map_lookup
from tallyhouse.operators.point_in_time import join_as_of
from tallyhouse.operators.skew import join_parent, with_global_rank

_IS_SOLD = "status IS NULL OR status NOT IN ('cancelled', 'returned')"
_UNITS = "coalesce(sum(quantity), 0)"
_REVENUE = "CAST(coalesce(sum(quantity * unit_price), 0) AS DECIMAL(38, 2))"
_MONTHS_PER_GRAIN = {"month": 1, "quarter": 3, "year": 12}


def sold_orders(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Return the orders that have sold items, with their ``sold_items``, ``units`` and ``revenue`` totals."""
    totals = items.groupBy("order_id").agg(
        *alias_exprs(sold_items="count(*)", units=_UNITS, revenue=_REVENUE)
    )
    return orders.filter(_IS_SOLD).join(totals, "order_id")


def daily_revenue(orders: DataFrame, items: DataFrame, *also_by: str) -> DataFrame:
    """Aggregate orders, items, units and revenue by order day and any order columns in ``also_by``."""
    by_day = sold_orders(orders, items).groupBy(
        *alias_exprs(order_day="to_date(order_date)"), *also_by
    )
    return by_day.agg(
        *alias_exprs(
            order_count="count(*)",
            sold_items="sum(sold_items)",
            units="sum(units)",
            revenue="sum(revenue)",
        )
    )


def revenue_by_period(daily_totals: DataFrame) -> DataFrame:
    """Compute period-over-period revenue by day, month, quarter and year, including periods without sales.

    Dates outside the calendar range are excluded, which limits each window to one row per calendar day.
    """
    period_starts = ", ".join(
        f"{literal(grain)}, trunc(order_day, {literal(grain)})"
        for grain in _MONTHS_PER_GRAIN
    )
    period_totals = (
        daily_totals.filter(in_calendar("order_day"))
        .selectExpr(
            "revenue",
            f"explode(map('day', order_day, {period_starts})) AS (grain, start)",
        )
        .groupBy("grain", "start")
        .agg(*alias_exprs(amount="sum(revenue)"))
    )
    months = map_lookup("grain", _MONTHS_PER_GRAIN)
    step = f"IF(grain = 'day', make_interval(0, 0, 0, 1), make_interval(0, {months}))"
    gap_fill_end = "coalesce(date_sub(lead(start) OVER (PARTITION BY grain ORDER BY start), 1), start)"
    return (
        period_totals.selectExpr("*", f"{gap_fill_end} AS until")
        .selectExpr("*", f"explode(sequence(start, until, {step})) AS period_start")
        .selectExpr(
            "grain", "period_start", "IF(period_start = start, amount, 0) AS revenue"
        )
        .selectExpr(
            "*",
            "lag(revenue) OVER (PARTITION BY grain ORDER BY period_start) AS previous_revenue",
        )
        .selectExpr("*", "revenue - previous_revenue AS change_amount")
        .selectExpr(
            "*",
            "try_divide(double(change_amount), double(previous_revenue)) * 100 AS change_percent",
        )
    )


def revenue_by_country(
    orders: DataFrame, items: DataFrame, history: DataFrame
) -> DataFrame:
    """Rank countries by revenue, using each customer's country as of the order date and ignoring later changes."""
    versions = history.selectExpr("customer_id", "country", "valid_from", "valid_to")
    country_totals = (
        join_as_of(sold_orders(orders, items), versions, "customer_id", "order_date")
        .groupBy(
            *alias_exprs(
                country=f"IF(version IS NULL, {literal(UNKNOWN_TEXT)}, version.country)"
            )
        )
        .agg(*alias_exprs(order_count="count(*)", revenue="sum(revenue)"))
    )
    return with_global_rank(
        country_totals, [F.desc("revenue"), F.asc_nulls_last("country")], "revenue_rank"
    )


def top_products(
    orders: DataFrame, items: DataFrame, products: DataFrame, count: int = 10
) -> DataFrame:
    """Return the top ``count`` products by revenue. Unknown products are grouped and ranked as a single product."""
    totals = (
        _sold_items(orders, items)
        .groupBy("product_id")
        .agg(*alias_exprs(units=_UNITS, revenue=_REVENUE))
    )
    product_lookup = products.selectExpr(
        "product_id", "struct(product_id, product_name, category) AS product"
    )
    unknown_label = literal(UNKNOWN_TEXT)
    unknown_product = f"struct({UNKNOWN_ID}L AS product_id, {unknown_label} AS product_name, {unknown_label} AS category)"
    top_n = (
        totals.join(product_lookup, "product_id", "left")
        .groupBy(*alias_exprs(product=f"coalesce(product, {unknown_product})"))
        .agg(*alias_exprs(units="sum(units)", revenue="sum(revenue)"))
        .orderBy(["revenue", "product"], ascending=[False, True])
        .limit(count)
    )
    # The limit above bounds the size of the collected list.
    sorted_top_n = top_n.selectExpr(
        "sort_array(collect_list(struct(-revenue AS shortfall, product, units))) AS podium"
    )
    return sorted_top_n.selectExpr("posexplode(podium) AS (place, winner)").selectExpr(
        "place + 1 AS revenue_rank",
        "winner.product.*",
        "winner.units",
        "-winner.shortfall AS revenue",
    )


def category_performance(
    orders: DataFrame, items: DataFrame, products: DataFrame
) -> DataFrame:
    """Rank categories by revenue. Historical sales are attributed to each product's current category."""
    category_lookup = products.selectExpr("product_id", "category", "true AS is_listed")
    category_totals = (
        join_parent(_sold_items(orders, items), category_lookup, "product_id")
        .groupBy(
            *alias_exprs(category=f"IF(is_listed, category, {literal(UNKNOWN_TEXT)})")
        )
        .agg(
            *alias_exprs(
                order_count="count(DISTINCT order_id)", units=_UNITS, revenue=_REVENUE
            )
        )
    )
    return with_global_rank(
        category_totals,
        [F.desc("revenue"), F.asc_nulls_last("category")],
        "revenue_rank",
    )


def monthly_buyers(orders: DataFrame) -> DataFrame:
    """Estimate the number of distinct buyers in each month and in its trailing twelve months.

    Each month is aggregated into one HyperLogLog sketch with a standard error of 0.6 percent. The trailing estimate
    merges twelve sketches, which avoids reading or shuffling each order twelve times.
    """
    monthly_sketches = (
        orders.filter("customer_id IS NOT NULL AND order_date IS NOT NULL")
        .groupBy(*alias_exprs(month="trunc(order_date, 'month')"))
        .agg(*alias_exprs(orders="count(*)", sketch="hll_sketch_agg(customer_id, 15)"))
    )
    return (
        monthly_sketches.selectExpr("*", "explode(sequence(0, 11)) AS age")
        .groupBy(*alias_exprs(month_start="add_months(month, age)"))
        .agg(
            *alias_exprs(
                order_count="max(IF(age = 0, orders, NULL))",
                buyers="max(IF(age = 0, hll_sketch_estimate(sketch), NULL))",
                buyers_12_months="hll_sketch_estimate(hll_union_agg(sketch))",
            )
        )
        .filter("order_count IS NOT NULL")
    )


def _sold_items(orders: DataFrame, items: DataFrame) -> DataFrame:
    return join_parent(
        items, orders.filter(_IS_SOLD).selectExpr("order_id"), "order_id", "inner"
    )
