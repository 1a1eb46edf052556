"""Current stock levels and reorder alerts from the inventory log stream."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from shelfcast.operators.aggregation import get_latest_rows
from shelfcast.operators.alerts import (
    READING_COLUMNS,
    detect_reorder_alerts,
    get_stock_readings,
)
from shelfcast.operators.columns import drop_null_rows
from shelfcast.sources.tables import INVENTORY_LOG
from shelfcast.sources.workspace import materialize
from shelfcast.streaming.job import STREAM_SOURCE, MergeJob

RECENCY_COLUMNS = ["received_date", "entry_id"]


class CurrentStockStream(MergeJob):
    """Maintain the latest entry per product. A late row for an earlier date never overwrites it."""

    source = INVENTORY_LOG.only(
        "product_id",
        "entry_id",
        "received_date",
        "stock_quantity",
        "reorder_point",
        "supplier_id",
    )
    arrival_order = "entry_id"
    schema = f"{source.schema}, entries bigint"

    def contributions(self, batch_df: DataFrame) -> DataFrame:
        valid_df = drop_null_rows(
            batch_df, "product_id", "received_date", "stock_quantity"
        )
        return valid_df.select(*self.source.columns, lit(1).alias("entries"))

    def combine(self, existing_df: DataFrame, new_df: DataFrame) -> DataFrame:
        return get_latest_rows(
            existing_df.unionByName(new_df),
            ["product_id"],
            RECENCY_COLUMNS,
            entries=F.sum("entries"),
        )


class ReorderAlertStream(MergeJob):
    """Append an alert whenever a product's stock falls to its reorder point. Rows must arrive in `entry_id` order.

    The state is a table of each product's latest reading, which is prepended to the next batch. Unlike a
    per-key state function, this lets the rows of a hot key be spread across many tasks.
    """

    source = INVENTORY_LOG.only(*READING_COLUMNS)
    arrival_order = "entry_id"
    schema = source.schema

    def contributions(self, batch_df: DataFrame) -> DataFrame:
        return get_stock_readings(batch_df)

    def combine(self, existing_df: DataFrame, new_df: DataFrame) -> DataFrame:
        return get_latest_rows(
            existing_df.unionByName(new_df), ["product_id"], RECENCY_COLUMNS
        )

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        """Write the batch's alerts, then update the state. A retry between the two steps rewrites the same alerts."""
        if batch_id <= self.last_batch():
            return
        new_df = materialize(self.contributions(batch_df))
        state_df = self.combine(
            self.table.deltas().join(
                new_df.select("product_id").distinct(), "product_id"
            ),
            new_df.limit(0),
        )
        previous_df = materialize(state_df).withColumn("is_new", lit(False))
        readings_df = previous_df.unionByName(new_df.withColumn("is_new", lit(True)))
        self.write_batch(
            "alerts",
            detect_reorder_alerts(readings_df).filter("is_new").drop("is_new"),
            batch_id,
        )
        self.table.merge(new_df, self.combine, STREAM_SOURCE, batch_id)

    def result(self) -> DataFrame:
        """Return all alerts from committed batches."""
        return self.read_batches("alerts", f"{self.schema}, shortfall double").drop(
            "batch"
        )
