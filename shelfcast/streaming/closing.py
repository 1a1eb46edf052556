"""Close business days as the inventory log streams in, and quarantine rows that arrive too late."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    datediff,
    get,
    greatest,
    isnotnull,
    isnull,
    lit,
    when,
    zeroifnull,
)

from shelfcast.functions.numeric import bisect_left, total
from shelfcast.operators.columns import (
    drop_null_rows,
    collection_literal,
    alias_columns,
)
from shelfcast.sources import files
from shelfcast.sources.tables import INVENTORY_LOG
from shelfcast.sources.workspace import scratch_tables
from shelfcast.streaming.job import STREAM_SOURCE, MergeJob

CLOSING_DAYS = 2

# Minimum fraction of dated rows that a recommended closing delay must accept.
TARGET_ACCEPTANCE_RATE = 0.99

UNDATED, DAY_CLOSED = "no_date", "day_closed"

SUM_COLUMNS = (
    "accepted_entries",
    "accepted_sales",
    "rejected_entries",
    "rejected_sales",
)


class DayClosingStream(MergeJob):
    """Close each day once a row dated at least `closing_days` later arrives. Rows must arrive in `entry_id` order.

    Rows with a null date or for a closed day are rejected, so a closed day's accepted totals never change. Unlike
    Spark's watermark, which advances once per batch, this rule applies per row and is independent of batch boundaries.
    """

    source = INVENTORY_LOG
    arrival_order = "entry_id"
    schema = (
        "received_date date, accepted_entries bigint, accepted_sales double, rejected_entries bigint, "
        "rejected_sales double, max_days_behind int"
    )

    def __init__(
        self, spark: SparkSession, folder: str, closing_days: int = CLOSING_DAYS
    ):
        super().__init__(spark, folder)
        self.closing_days = files.read_or_create_json(
            spark, files.join(folder, "closing_days.json"), closing_days
        )
        if self.closing_days != closing_days:
            raise ValueError(
                f"The days in {folder} close after {self.closing_days} days, not {closing_days}"
            )

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        """Write the rejected rows and batch counts. Both become visible once the daily aggregates are merged."""
        if batch_id <= self.last_batch():
            return
        validated_df = self._judged(batch_df)
        self.write_batch("quarantine", drop_null_rows(validated_df, "reason"), batch_id)
        with scratch_tables(self.spark) as store:
            daily_df = store(self.contributions(validated_df))
            accepted = total("accepted_entries")
            rejected = total("rejected_entries")
            counts = {
                "read_rows": accepted + rejected,
                "accepted_rows": accepted,
                "rejected_rows": rejected,
            }
            self.write_batch("batches", daily_df.agg(*alias_columns(counts)), batch_id)
            self.table.merge(daily_df, self.combine, STREAM_SOURCE, batch_id)

    def contributions(self, batch_df: DataFrame) -> DataFrame:
        aggregates = {"max_days_behind": F.max("days_behind")}
        for status, condition in {
            "accepted": isnull("reason"),
            "rejected": isnotnull("reason"),
        }.items():
            aggregates[f"{status}_entries"] = count_if(condition)
            aggregates[f"{status}_sales"] = total(when(condition, col("sales_volume")))
        return batch_df.groupBy("received_date").agg(*alias_columns(aggregates))

    def combine(self, existing_df: DataFrame, new_df: DataFrame) -> DataFrame:
        aggregates = {
            **{name: total(name) for name in SUM_COLUMNS},
            "max_days_behind": F.max("max_days_behind"),
        }
        return (
            existing_df.unionByName(new_df)
            .groupBy("received_date")
            .agg(*alias_columns(aggregates))
        )

    def result(self) -> DataFrame:
        age_days = datediff(self._latest_day().scalar(), "received_date")
        return self.table.read().withColumn(
            "is_closed", coalesce(age_days >= self.closing_days, lit(False))
        )

    def quarantine(self) -> DataFrame:
        """Return the rejected rows with all source columns, plus `reason`, `days_behind` (lateness) and `batch`."""
        return self.read_batches(
            "quarantine", f"{self.source.schema}, reason string, days_behind int"
        )

    def batch_counts(self) -> DataFrame:
        """Return `read_rows`, `accepted_rows` and `rejected_rows` for each `batch`."""
        return self.read_batches(
            "batches", "read_rows bigint, accepted_rows bigint, rejected_rows bigint"
        )

    def _latest_day(self) -> DataFrame:
        return self.table.deltas().agg(F.max("received_date"))

    def _judged(self, batch_df: DataFrame) -> DataFrame:
        days_behind = datediff(
            _max_preceding_date(batch_df, self._latest_day().first()[0]),
            "received_date",
        )
        lateness_df = batch_df.withColumn("days_behind", days_behind)
        is_late = col("days_behind") >= self.closing_days
        reason = when(isnull("received_date"), UNDATED).when(is_late, DAY_CLOSED)
        return lateness_df.withColumns(
            {"reason": reason, "days_behind": when(is_late, col("days_behind"))}
        )


def evaluate_closing_delays(
    log_df: DataFrame, accepted_share: float = TARGET_ACCEPTANCE_RATE
) -> DataFrame:
    """Report what `DayClosingStream` would reject from a stored log, for each `closing_days` that accepts more rows.

    `incomplete_days` counts days that close before their last row arrives. The shortest delay that reaches
    `accepted_share` is recommended. Rows with a null date are excluded because every delay rejects them. A single
    aggregation by day and lateness covers all delays, and its output size is bounded by the date range.
    """
    if not 0 < accepted_share <= 1:
        raise ValueError("The accepted share must be above 0 and at most 1")
    days_behind = greatest(
        datediff(_max_preceding_date(log_df, None), "received_date"), lit(0)
    )
    dated_df = drop_null_rows(log_df, "received_date").withColumn(
        "closing_days", days_behind + 1
    )
    arrivals_df = dated_df.groupBy("received_date", "closing_days").agg(
        count("*").alias("entries"), total("sales_volume").alias("sales")
    )
    completes_day = col("closing_days") == F.max("closing_days").over(
        Window.partitionBy("received_date")
    )
    loss_columns = {
        "entries": "rejected_entries",
        "sales": "rejected_sales",
        "days": "incomplete_days",
    }
    flagged_df = arrivals_df.withColumn("days", completes_day.cast("int"))
    delay_totals_df = flagged_df.groupBy("closing_days").agg(
        *[total(name).alias(name) for name in loss_columns]
    )

    delay_window = Window.orderBy("closing_days")
    longer_delays_window = delay_window.rowsBetween(1, Window.unboundedFollowing)
    losses_df = delay_totals_df.withColumns(
        {
            loss_col: zeroifnull(F.sum(total_col).over(longer_delays_window))
            for total_col, loss_col in loss_columns.items()
        }
    )
    accepted = F.sum("entries").over(delay_window)
    metrics = {
        "accepted_entries": accepted,
        "accepted_share": accepted / (accepted + col("rejected_entries")),
    }
    is_recommended = (
        count_if(col("accepted_share") >= accepted_share).over(delay_window) == 1
    )
    return losses_df.select(
        "closing_days", *alias_columns(metrics), *loss_columns.values()
    ).withColumn("is_recommended", is_recommended)


def _max_preceding_date(df: DataFrame, previous_max_date: date | None) -> Column:
    """Return the running maximum date over preceding rows, starting from the maximum of earlier batches.

    The maximum can only increase at a date's first entry, so the lookup is bounded by the number of distinct dates
    and the rows do not need to be sorted.
    """
    first_entries_df = (
        drop_null_rows(df, "received_date")
        .groupBy("received_date")
        .agg(F.min("entry_id").alias("entry_id"))
    )
    entry_ids, max_dates = [], [previous_max_date]
    for entry_id, day in sorted(
        first_entries_df.select("entry_id", "received_date").collect()
    ):
        if max_dates[-1] is None or day > max_dates[-1]:
            entry_ids.append(entry_id)
            max_dates.append(day)
    return get(
        collection_literal(max_dates, "array<date>"),
        bisect_left(collection_literal(entry_ids, "array<bigint>"), col("entry_id")),
    )
