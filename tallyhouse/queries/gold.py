"""Star schema jobs: individual table builds, transform runs and warehouse refreshes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.entities import CUSTOMERS, ORDER_ITEMS, ORDERS, PRODUCTS, SHIPMENTS
from tallyhouse.frames import create_literal_df, alias_exprs, union_all
from tallyhouse.operators import star
from tallyhouse.operators.skew import join_parent
from tallyhouse.plans.refresh import refresh
from tallyhouse.plans.transform import (
    DIMENSION_TABLES,
    ORDER_TABLES,
    SHIPMENT_TABLES,
    SILVER_TABLES,
    transform,
)
from tallyhouse.queries.trial import seed_warehouse_from_export, empty_warehouse
from tallyhouse.scratch import scratch_folder
from tallyhouse.sources.export import Export
from tallyhouse.sources.warehouse import Warehouse


def dim_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the SCD Type 2 customer dimension. ``valid_to`` is a string because pandas cannot represent year 9999."""
    dimension = _materialize(
        "dim_customer", star.dim_customer(Export(spark, data_dir).customer_history())
    )
    return dimension.withColumn(
        "valid_to", F.date_format("valid_to", "yyyy-MM-dd HH:mm:ss.SSSSSS")
    )


def dim_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the product dimension with current attributes only."""
    return _materialize(
        "dim_product", star.dim_product(Export(spark, data_dir).current(PRODUCTS))
    )


def fct_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the order fact table with the customer version at order time, the shipment and three date keys."""
    export = Export(spark, data_dir)
    orders = export.current(
        ORDERS, "customer_id", "status", "payment_method", "order_date"
    )
    shipments = export.current(
        SHIPMENTS, "order_id", "carrier", "shipped_at", "delivered_at"
    )
    return _materialize(
        "fct_orders",
        star.fct_orders(orders, shipments, export.customer_history("customer_id")),
    )


def fct_order_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the order item fact table with the customer version at order time, the product and the order date key."""
    export = Export(spark, data_dir)
    fact = star.fct_order_items(
        export.current(ORDER_ITEMS, "order_id", "product_id", "quantity", "unit_price"),
        export.current(ORDERS, "customer_id", "order_date"),
        export.current(PRODUCTS, "product_id"),
        export.customer_history("customer_id"),
    )
    return _materialize("fct_order_items", fact)


def transform_dimensions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return both dimensions' members after two runs of one snapshot each: on validated bronze, then all bronze."""
    export = Export(spark, data_dir)
    warehouse = seed_warehouse_from_export(export, [CUSTOMERS, PRODUCTS])
    as_of = export.times.warehouse_time
    for read_limits in (warehouse.validated(), warehouse.landed()):
        transform(
            warehouse,
            as_of,
            DIMENSION_TABLES,
            horizon=read_limits,
            snapshot_each_landing=False,
        )
    customers = warehouse.table("dim_customer").selectExpr(
        "'customer'",
        "customer_sk",
        "customer_id",
        "email",
        "country",
        "valid_from",
        "is_current",
    )
    products = warehouse.table("dim_product").selectExpr(
        "'product'",
        "product_sk",
        "product_id",
        "product_name",
        "category",
        "NULL",
        "true",
    )
    return customers.union(products).toDF(
        "dimension",
        "member_sk",
        "member_id",
        "label",
        "segment",
        "valid_from",
        "is_current",
    )


def transform_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-order totals from both fact tables after two runs: on validated bronze, then all bronze."""
    export = Export(spark, data_dir)
    warehouse = seed_warehouse_from_export(export)
    for read_limits in (warehouse.validated(), warehouse.landed()):
        transform(
            warehouse,
            export.times.warehouse_time,
            horizon=read_limits,
            tested=ORDER_TABLES,
        )
    return _order_totals(warehouse).drop("updated_at")


def transform_shipments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return silver shipment merge metrics for three runs: on validated bronze, then twice on all bronze."""
    export = Export(spark, data_dir)
    warehouse = seed_warehouse_from_export(export, [SHIPMENTS])
    bronze_log = warehouse.bronze(SHIPMENTS)
    silver_table = warehouse.silver(SHIPMENTS)
    merge_stats, count_dfs = [], []
    for run_no, read_limits in enumerate(
        [warehouse.validated(), warehouse.landed(), warehouse.landed()], start=1
    ):
        pending_df = bronze_log.read(
            silver_table.state().max_ingestion_id, read_limits[SHIPMENTS.name]
        )
        result = transform(
            warehouse, export.times.warehouse_time, SHIPMENT_TABLES, horizon=read_limits
        )
        merge_stats.append({"run_no": run_no, **vars(result.merges[SHIPMENTS.name])})
        count_dfs.append(
            pending_df.selectExpr(
                f"{run_no} AS run_no", "1L AS rows_read", "0L AS failures"
            )
        )
        null_tests = result.test_results.where("rule = 'not_null'")
        count_dfs.append(
            null_tests.selectExpr(f"{run_no} AS run_no", "0L AS rows_read", "failures")
        )
    totals = (
        union_all(count_dfs)
        .groupBy("run_no")
        .agg(*alias_exprs(rows_read="sum(rows_read)", null_failures="sum(failures)"))
    )
    schema = "run_no INT, inserted BIGINT, updated BIGINT, total_rows BIGINT, max_ingestion_id BIGINT"
    return totals.join(
        create_literal_df(spark, merge_stats, schema), "run_no"
    ).selectExpr(
        "run_no",
        "rows_read",
        "inserted",
        "updated",
        "total_rows",
        "null_failures",
        "max_ingestion_id",
    )


def warehouse_initial_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run an initial load from the source tables and return order items joined to their dimensions."""
    as_of = Export(spark, data_dir).times.source_time
    warehouse = refresh(spark, data_dir, scratch_folder(spark).uri, as_of).warehouse
    items = join_parent(
        warehouse.table("fct_order_items"),
        warehouse.table("dim_customer"),
        "customer_sk",
    )
    return join_parent(items, warehouse.table("dim_product"), "product_sk").selectExpr(
        "order_item_id",
        "order_id",
        "customer_id",
        "country",
        "product_id",
        "category",
        "quantity",
        "unit_price",
        "order_date_sk",
    )


def warehouse_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run one incremental refresh of the exported warehouse and return each order's totals and country.

    An export has no silver layer, so silver is first rebuilt up to the validation checkpoint.
    """
    export = Export(spark, data_dir)
    warehouse = seed_warehouse_from_export(export)
    transform(
        warehouse,
        export.times.warehouse_time,
        SILVER_TABLES,
        tested=(),
        store_customers=True,
    )
    refresh(spark, data_dir, warehouse.folder.uri, export.times.source_time)
    return join_parent(
        _order_totals(warehouse), warehouse.table("dim_customer"), "customer_sk"
    ).selectExpr(
        "order_id",
        "status",
        "updated_at",
        "country",
        "fact_rows",
        "item_rows",
        "unknown_products",
        "amount",
    )


def _materialize(name: str, rows: DataFrame) -> DataFrame:
    table = empty_warehouse(rows.sparkSession).gold(name)
    table.replace(rows)
    return table.read()


def _order_totals(warehouse: Warehouse) -> DataFrame:
    return star.order_totals(
        warehouse.table("fct_orders"), warehouse.table("fct_order_items")
    )
