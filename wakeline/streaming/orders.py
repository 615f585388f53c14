"""Incrementally maintain totals and search documents from the order change stream."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wakeline.operators import envelopes
from wakeline.operators.documents import build_documents
from wakeline.operators.envelopes import RECORD_ID, TOPIC_ORDER
from wakeline.operators.joins import salted_join
from wakeline.operators.keyed import latest
from wakeline.operators.orders import ORDER_STATE_SCHEMA, latest_states, to_order_states
from wakeline.session import cached
from wakeline.sinks.keyed import CounterTable, KeyedTable
from wakeline.sources.captured import PRODUCTS
from wakeline.streaming.job import BatchId, StreamJob
from wakeline.streaming.replication import create_quarantine_table

_PRODUCT_STATE_SCHEMA = (
    "partition_id bigint, record_offset bigint, product_status string, description string,"
    " value double"
)
_PRODUCT_CUSTOMER_KEY = ("product_id", "customer_id")
_TOTALS_SCHEMA = "order_count bigint, total_quantity bigint"


class OrderTotalsJob(StreamJob):
    """Maintains per-product totals of live orders incrementally, without a full recomputation.

    Each change retracts the order's previous contribution and adds its new one. Distinct counts
    do not support retraction, so orders are also counted per product and customer; a customer
    counts toward a product while that order count is above 0.

    Attributes:
        totals: `order_count`, `total_quantity` and `customer_count` per `product_id`.
    """

    def __init__(self, spark: SparkSession, state_dir: str):
        super().__init__(spark, state_dir)
        self.totals = CounterTable(
            spark,
            f"{state_dir}/totals",
            f"product_id string, {_TOTALS_SCHEMA}, customer_count bigint",
            ["product_id"],
        )
        pair_schema = f"product_id string, customer_id bigint, {_TOTALS_SCHEMA}"
        self._pairs = CounterTable(
            spark,
            f"{state_dir}/pairs",
            pair_schema,
            _PRODUCT_CUSTOMER_KEY,
            for_lookups=True,
        )
        self._orders = _create_order_table(spark, state_dir)

    def write_batch(self, rows: DataFrame, batch: BatchId) -> None:
        """Apply the batch's net deltas to the totals."""
        with (
            cached(latest_states(to_order_states(rows))) as incoming,
            cached(
                self._pairs.merge(
                    _compute_order_deltas(incoming, self._orders.lookup(incoming))
                )
            ) as deltas,
        ):
            # Write each table before those it derives from, so a retry computes the same deltas.
            self.totals.update(
                _add_customer_count_deltas(deltas, self._pairs.lookup(deltas)),
                batch.label,
            )
            self._pairs.append(deltas, batch.label)
            self._orders.append(incoming, batch.label)


class OrderDocumentsJob(StreamJob):
    """Maintains one search document per live order, enriched with its product's current fields.

    Each batch first stores its order and product changes, then rebuilds the documents of changed
    orders and of all orders for changed products. Run the job on `combined(orders, records)`.

    Attributes:
        quarantine: Product records that are not valid change events.
    """

    def __init__(self, spark: SparkSession, state_dir: str):
        super().__init__(spark, state_dir)
        self.quarantine = create_quarantine_table(spark, state_dir)
        self._orders = _create_order_table(spark, state_dir)
        self._products = KeyedTable(
            spark,
            f"{state_dir}/products",
            f"product_id string, {_PRODUCT_STATE_SCHEMA}",
            ["product_id"],
            partial(latest, keys=["product_id"], order=TOPIC_ORDER),
            for_lookups=True,
        )
        # An order that changes product leaves a stale entry here, which only costs an extra rewrite.
        self._ordered = KeyedTable(
            spark,
            f"{state_dir}/ordered",
            "product_id string, order_id bigint",
            ["product_id"],
            lambda df: df.distinct(),
            for_lookups=True,
        )
        # Each order version has a fixed product, whose offsets only increase, so they break ties.
        self._index = KeyedTable(
            spark,
            f"{state_dir}/index",
            "order_id bigint, log_pos bigint, is_live boolean, product_id string, quantity int,"
            f" {_PRODUCT_STATE_SCHEMA}",
            ["order_id"],
            partial(latest, keys=["order_id"], order=["log_pos", *TOPIC_ORDER]),
        )

    @staticmethod
    def combined(order_changes: DataFrame, product_records: DataFrame) -> DataFrame:
        """Union both streams so that they share a checkpoint and the index has a single writer."""
        return order_changes.unionByName(product_records, allowMissingColumns=True)

    def load_snapshot(self, products: DataFrame) -> None:
        """Load the initial product snapshot before the first batch. Later calls are no-ops."""
        if self._products.is_new():
            snapshot_changes = envelopes.build_snapshot_changes(products, PRODUCTS)
            self._products.append(_build_product_states(snapshot_changes), "snapshot")

    def write_batch(self, rows: DataFrame, batch: BatchId) -> None:
        """Upsert and delete the documents affected by the batch's order and product changes."""
        product_records = rows.select(
            *RECORD_ID, "record_key", "record_value", "broker_ts"
        )
        with cached(envelopes.decode(product_records, PRODUCTS)) as decoded:
            self.quarantine.add(envelopes.rejects(decoded), batch.label)
            self._products.update(
                _build_product_states(envelopes.filter_valid_changes(decoded)),
                batch.label,
            )
        self._orders.update(
            to_order_states(rows.dropna(subset="order_id")), batch.label
        )
        changed_orders = self._orders.written(batch.label)
        self._ordered.append(
            changed_orders.filter("is_live AND product_id IS NOT NULL"), batch.label
        )

        affected_orders = self._ordered.lookup(self._products.written(batch.label))
        with (
            cached(
                affected_orders.select("order_id").union(
                    changed_orders.select("order_id")
                )
            ) as ids_to_reindex,
            cached(self._orders.lookup(ids_to_reindex)) as orders,
        ):
            products = self._products.lookup(orders)
            documents = salted_join(
                orders, products, ["product_id"], ["order_id"], how="left"
            )
            self._index.append(documents, batch.label)

    def documents(self) -> DataFrame:
        """Return the live order documents. `product_status` is `live`, `deleted` or `unknown`."""
        status = F.coalesce("product_status", F.lit("unknown")).alias("product_status")
        live_docs = self._index.read().filter("is_live")
        return live_docs.select(
            "order_id", "product_id", "quantity", status, "description", "value"
        )


def _create_order_table(spark: SparkSession, state_dir: str) -> KeyedTable:
    path, key = f"{state_dir}/orders", ["order_id"]
    return KeyedTable(
        spark, path, ORDER_STATE_SCHEMA, key, latest_states, for_lookups=True
    )


def _build_product_states(changes: DataFrame) -> DataFrame:
    status = (
        F.when(F.col("is_deleted"), "deleted").otherwise("live").alias("product_status")
    )
    return build_documents(changes, PRODUCTS, *RECORD_ID).select(
        F.col("id").alias("product_id"), *RECORD_ID, status, "description", "value"
    )


def _compute_order_deltas(incoming: DataFrame, existing: DataFrame) -> DataFrame:
    """For each order with a newer state, retract its old contribution and emit its new one."""

    def build_signed_states(states: DataFrame, sign: int, alias: str) -> DataFrame:
        state = F.struct(
            "log_pos",
            "is_live",
            *_PRODUCT_CUSTOMER_KEY,
            "quantity",
            F.lit(sign).alias("sign"),
        )
        return states.select("order_id", state.alias(alias))

    return (
        build_signed_states(incoming, 1, "new")
        .join(build_signed_states(existing, -1, "old"), "order_id", "left")
        .filter(F.isnull("old") | (F.col("new.log_pos") > F.col("old.log_pos")))
        .select(F.inline(F.array("old", "new")))
        .filter("is_live")
        .select(
            *_PRODUCT_CUSTOMER_KEY,
            F.col("sign").alias("order_count"),
            (F.col("sign") * F.zeroifnull("quantity").cast("bigint")).alias(
                "total_quantity"
            ),
        )
    )


def _add_customer_count_deltas(deltas: DataFrame, existing: DataFrame) -> DataFrame:
    """Add each product-customer pair's change to the distinct customer count: 1, -1 or 0."""
    # A struct join key is null-safe, so pairs with a null product still match.
    join_key = F.struct(*_PRODUCT_CUSTOMER_KEY).alias("pair")
    existing_counts = existing.select(join_key, F.col("order_count").alias("had"))
    prev_count = F.zeroifnull("had")
    presence_delta = (prev_count + F.col("order_count") > 0).cast("int") - (
        prev_count > 0
    ).cast("int")
    customer_delta = (
        F.when(F.isnotnull("customer_id"), presence_delta)
        .otherwise(0)
        .alias("customer_count")
    )
    joined = deltas.select("*", join_key).join(existing_counts, "pair", "left")
    return joined.select("product_id", "order_count", "total_quantity", customer_delta)
