"""Views across two replicated tables: orders and the customers they belong to."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wakeline.functions.columns import floor_div
from wakeline.operators.envelopes import TOPIC_ORDER, is_delete
from wakeline.operators.joins import salted_join
from wakeline.operators.keyed import latest
from wakeline.operators.ordered import with_row_number
from wakeline.session import checkpoint_dataframe

ORDER_STATE_SCHEMA = (
    "order_id bigint, log_pos bigint, is_live boolean, customer_id bigint, product_id string,"
    " quantity int, order_date date"
)


def to_order_states(order_changes: DataFrame) -> DataFrame:
    """Convert each change to the resulting order state. `before_row` is ignored as unreliable."""
    is_live = ~is_delete() & F.isnotnull("after_row")
    return order_changes.select(
        "order_id", "log_pos", is_live.alias("is_live"), "after_row.*"
    )


def latest_states(states: DataFrame) -> DataFrame:
    """Return the latest state of each order by log position."""
    return latest(states, ["order_id"], ["log_pos"])


def get_live_orders(order_changes: DataFrame) -> DataFrame:
    """Return the orders that exist after applying all changes."""
    return latest_states(to_order_states(order_changes)).filter("is_live")


def build_customer_documents(
    customer_changes: DataFrame, orders: DataFrame
) -> DataFrame:
    """Build one document per live customer with its `row` and its live orders' ids and totals.

    A document holds all its order ids in one array, at eight bytes each. All other order data is
    aggregated before the shuffle. For customers too large for one row, see `paginate_orders`.
    """
    images = customer_changes.select("id", *TOPIC_ORDER, "op", "row")
    customers = latest(images, ["id"], TOPIC_ORDER).filter(~is_delete())
    totals = (
        orders.filter(F.isnotnull("customer_id"))
        .groupBy(F.col("customer_id").alias("id"))
        .agg(
            F.sort_array(F.collect_list("order_id")).alias("order_ids"),
            F.count("*").alias("order_count"),
            F.sum("quantity").alias("total_quantity"),
            F.max("order_date").alias("last_order_date"),
        )
    )
    return customers.join(totals, "id", "left").select(
        "id",
        "row",
        F.coalesce("order_ids", F.array().cast("array<bigint>")).alias("order_ids"),
        F.zeroifnull("order_count").alias("order_count"),
        F.zeroifnull("total_quantity").alias("total_quantity"),
        "last_order_date",
    )


def paginate_orders(orders: DataFrame, page_size: int) -> DataFrame:
    """Split each customer's ascending order ids into pages of up to `page_size`, one row per page.

    Index these pages when a customer has more orders than a single document should hold.
    """
    customer_orders = orders.filter(F.isnotnull("customer_id")).select(
        "customer_id", "order_id", "quantity"
    )
    page_number = (floor_div(F.col("place") - 1, page_size) + 1).alias("page_number")
    return (
        with_row_number(customer_orders, ["customer_id"], ["order_id"], "place")
        .groupBy("customer_id", page_number)
        .agg(
            F.sort_array(F.collect_list("order_id")).alias("order_ids"),
            F.zeroifnull(F.sum("quantity")).alias("total_quantity"),
        )
    )


def find_orphan_orders(customer_changes: DataFrame, orders: DataFrame) -> DataFrame:
    """Find orphan orders. `problem` is `no_customer`, `unknown_customer` or `deleted_customer`."""
    customers = latest(
        customer_changes.select("id", *TOPIC_ORDER, "op"), ["id"], TOPIC_ORDER
    )
    joined = salted_join(
        checkpoint_dataframe(orders.select("order_id", "customer_id")),
        customers.select(F.col("id").alias("customer_id"), "op"),
        ["customer_id"],
        spread_by=["order_id"],
        how="left",
    )
    problem = (
        F.when(F.isnull("customer_id"), "no_customer")
        .when(F.isnull("op"), "unknown_customer")
        .when(is_delete(), "deleted_customer")
    )
    return joined.filter(problem.isNotNull()).select(
        "order_id", "customer_id", problem.alias("problem")
    )
