"""Stock KPIs per load day and category, emitted once the day's window closes."""

import json
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    count,
    date_from_unix_date,
    histogram_numeric,
    lit,
    to_date,
    to_json,
    unix_seconds,
    window,
)
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.streaming.listener import StreamingQueryProgress

from shelfcast.functions.numeric import total
from shelfcast.operators.stock_reports import stock_kpi_aggregates
from shelfcast.sources import files
from shelfcast.sources.tables import INVENTORY_LOG
from shelfcast.streaming.watermarked import (
    SECONDS_PER_DAY,
    WatermarkedJob,
    day_to_timestamp,
)

# Histogram bins for counting a batch's rows by load day. Counts are exact for up to 100 years of distinct days.
MAX_BATCH_DAYS = 36_525

# Rows are aggregated before the shuffle and state is one row per open day and category, so a few tasks usually suffice.
STATE_PARTITIONS = 4


class DailyIndicatorStream(WatermarkedJob):
    """Append a load day's KPIs and evict its state once rows from two days later arrive.

    Rows must arrive in `loaded_at` order, within a one-day grace period. Later rows are counted in `progress`.
    """

    source = INVENTORY_LOG.only(
        "loaded_at", "category", "sales_volume", "stock_quantity", "max_stock"
    )
    arrival_order = "loaded_at"
    schema = (
        "load_day date, category string, entries bigint, sales_volume double, stockout_rate double, "
        "overstock_cost double"
    )

    def __init__(
        self, spark: SparkSession, folder: str, state_partitions: int = STATE_PARTITIONS
    ):
        super().__init__(spark, folder, state_partitions)

    def writer(self, rows: DataFrame) -> DataStreamWriter:
        arrival_histogram = to_json(
            histogram_numeric(unix_seconds("load_time"), lit(MAX_BATCH_DAYS))
        ).alias("days")
        load_day = date_from_unix_date(
            (unix_seconds("window.start") / SECONDS_PER_DAY).cast("int")
        )
        daily_df = (
            rows.withColumn("load_time", day_to_timestamp(to_date("loaded_at")))
            .observe("arrivals", arrival_histogram)
            .withWatermark("load_time", "1 day")
            .groupBy(window("load_time", "1 day"), "category")
            .agg(
                count("*").alias("entries"),
                total("sales_volume").alias("sales_volume"),
                *stock_kpi_aggregates(),
            )
        )
        output_df = daily_df.select(
            load_day.alias("load_day"), *daily_df.drop("window").columns
        )
        return (
            output_df.writeStream.outputMode("append")
            .format("parquet")
            .option("path", self._table())
        )

    def result(self) -> DataFrame:
        return self.spark.read.schema(self.schema).parquet(self._table())

    def late_rows(self, batch_progress: StreamingQueryProgress, watermark: str) -> int:
        """Count late input rows. Spark drops them after partial aggregation, so its metric counts groups, not rows."""
        if not super().late_rows(batch_progress, watermark):
            return 0
        last_closed_day_start = (
            datetime.fromisoformat(watermark).timestamp() - SECONDS_PER_DAY
        )
        histogram = json.loads(batch_progress.observedMetrics["arrivals"]["days"])
        return sum(
            int(day_bin["y"])
            for day_bin in histogram
            if day_bin["x"] <= last_closed_day_start
        )

    def _table(self) -> str:
        return files.join(self.folder, "table")
