"""Views of the replicated orders."""

from pyspark.sql import DataFrame, SparkSession

from wakeline.operators.orders import (
    build_customer_documents,
    get_live_orders,
    paginate_orders,
    find_orphan_orders,
)
from wakeline.plans.inputs import (
    read_customer_changes,
    read_product_stream,
    read_product_table,
)
from wakeline.session import resolve_work_folder
from wakeline.sinks.files import write_table
from wakeline.sources.tables import ORDER_CHANGES
from wakeline.streaming.orders import OrderDocumentsJob, OrderTotalsJob


def customer_order_documents(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Write one search document per customer, with that customer's current orders."""
    orders = get_live_orders(ORDER_CHANGES.read(spark, data_dir))
    documents = build_customer_documents(
        read_customer_changes(spark, data_dir), orders
    ).select(
        "id",
        "row.first_name",
        "row.email",
        "order_ids",
        "order_count",
        "total_quantity",
        "last_order_date",
    )
    return write_table(documents, f"{resolve_work_folder(spark, work_dir)}/customers")


def customer_order_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Paginate each customer's current orders into documents of at most 100 orders."""
    return paginate_orders(
        get_live_orders(ORDER_CHANGES.read(spark, data_dir)), page_size=100
    )


def live_order_totals(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Maintain order, quantity and customer totals per product from the order change stream."""
    job = OrderTotalsJob(spark, resolve_work_folder(spark, work_dir))
    job.catch_up(ORDER_CHANGES.stream(spark, data_dir))
    return job.totals.read()


def live_order_documents(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Maintain one search document per order from the order and product change streams."""
    job = OrderDocumentsJob(spark, resolve_work_folder(spark, work_dir))
    job.load_snapshot(read_product_table(spark, data_dir))
    orders = ORDER_CHANGES.stream(spark, data_dir)
    job.catch_up(job.combined(orders, read_product_stream(spark, data_dir)))
    return job.documents()


def orphan_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the live orders that have no matching live customer, each with a reason."""
    orders = get_live_orders(ORDER_CHANGES.read(spark, data_dir))
    return find_orphan_orders(read_customer_changes(spark, data_dir), orders)
