"""Sales per product and day, updated incrementally by a stream or by batch loads."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, expr, lit, max_by, to_date, trunc

from shelfcast.functions.dates import month_start
from shelfcast.functions.numeric import total
from shelfcast.operators.columns import drop_null_rows
from shelfcast.sources.merged_table import MergedTable
from shelfcast.sources.tables import INVENTORY_LOG, PRODUCT_DAY_KEY
from shelfcast.streaming.job import MergeJob

# A quarterly load is recorded under this prefix followed by the quarter's start date.
QUARTER_LOAD_PREFIX = "quarter from "

# A fully merged ID range is recorded under this prefix followed by its first ID.
FINISHED_RANGE_PREFIX = "entries from "


class DailySalesStream(MergeJob):
    """Aggregate entries, sales and late entries per product and day, updating past days when late rows arrive."""

    source = INVENTORY_LOG.only("loaded_at", *PRODUCT_DAY_KEY, "sales_volume")
    arrival_order = "loaded_at"
    schema = "product_id string, received_date date, entries bigint, sales_volume double, late_entries bigint"

    def contributions(self, batch_df: DataFrame) -> DataFrame:
        is_late = to_date("loaded_at") > col("received_date")
        return drop_null_rows(batch_df, *PRODUCT_DAY_KEY).select(
            *PRODUCT_DAY_KEY,
            lit(1).alias("entries"),
            "sales_volume",
            is_late.cast("bigint").alias("late_entries"),
        )

    def combine(self, existing_df: DataFrame, new_df: DataFrame) -> DataFrame:
        sums = [
            total(name).alias(name)
            for name in ("entries", "sales_volume", "late_entries")
        ]
        return existing_df.unionByName(new_df).groupBy(*PRODUCT_DAY_KEY).agg(*sums)


class DailySalesTable:
    """Entries, sales and closing stock per product and day, merged from named log loads and partitioned by month."""

    # `stock_entry_id` tracks which entry supplied the stock quantity, so loads can be applied in any order.
    schema = (
        "product_id string, received_date date, entries bigint, sales_volume double, stock_quantity double, "
        "load_count bigint, last_loaded_at timestamp_ntz, stock_entry_id bigint"
    )

    def __init__(self, spark: SparkSession, path: str):
        self.table = MergedTable(
            spark, path, self.schema, month_start(col("received_date"))
        )

    def apply_load(self, load_name: str, entries_df: DataFrame) -> bool:
        """Merge a load unless one with the same name was already applied, and return whether it was merged."""
        return self.table.merge(
            self._contributions(entries_df), self._combine, load_name
        )

    def apply_quarters(self, log_df: DataFrame) -> list[date]:
        """Merge a log as one load per calendar quarter of `loaded_at`, oldest first, and return the quarter starts.

        Safe to rerun after an interruption or as the log grows. Parquet filter pushdown does not apply to
        `loaded_at`, so each load also filters on its `entry_id` range to enable data skipping.
        """
        pending_df = self.pending(log_df)
        by_quarter = pending_df.groupBy(trunc(to_date("loaded_at"), "quarter"))
        affected_months = collect_set(self.table.partition).cast("array<string>")
        loads = sorted(
            by_quarter.agg(
                F.min("entry_id"), F.max("entry_id"), affected_months
            ).collect()
        )
        for quarter_start, first_id, last_id, months in loads:
            load_df = self._contributions(
                pending_df.filter(
                    _loaded_in_quarter(quarter_start)
                    & col("entry_id").between(first_id, last_id)
                )
            )
            self.table.merge(
                load_df,
                self._combine,
                f"{QUARTER_LOAD_PREFIX}{quarter_start}",
                last_id,
                months,
            )
        if loads:
            self._record_range(
                log_df, min(load[1] for load in loads), max(load[2] for load in loads)
            )
        return [load[0] for load in loads]

    def pending(self, log_df: DataFrame) -> DataFrame:
        """Return the entries not yet merged by `apply_quarters`. The scan skips ID ranges from completed runs."""
        pending_df = drop_null_rows(log_df, *PRODUCT_DAY_KEY)
        for quarter_start, last_id in self._recorded(QUARTER_LOAD_PREFIX).items():
            pending_df = pending_df.filter(
                ~_loaded_in_quarter(date.fromisoformat(quarter_start))
                | (col("entry_id") > last_id)
            )
        for first_id, last_id in self._recorded(FINISHED_RANGE_PREFIX).items():
            pending_df = pending_df.filter(
                ~col("entry_id").between(int(first_id), last_id)
            )
        return pending_df

    def result(self) -> DataFrame:
        """Return the current contents of the table."""
        return self.table.read().drop("stock_entry_id")

    def _recorded(self, prefix: str) -> dict[str, int]:
        return {
            name.removeprefix(prefix): last_id
            for name, last_id in self.table.applied().items()
            if name.startswith(prefix)
        }

    def _record_range(self, log_df: DataFrame, first_id: int, last_id: int) -> None:
        """Record a merged ID range. To limit their number, extend an earlier range if its start is still in the log."""
        start_ids = [first_id, *map(int, self._recorded(FINISHED_RANGE_PREFIX))]
        first_id = (
            log_df.filter(col("entry_id").isin(start_ids))
            .agg(F.min("entry_id"))
            .first()[0]
        )
        self.table.merge(
            log_df.limit(0),
            self._combine,
            f"{FINISHED_RANGE_PREFIX}{first_id}",
            last_id,
            touched=(),
        )

    @staticmethod
    def _contributions(entries_df: DataFrame) -> DataFrame:
        return drop_null_rows(entries_df, *PRODUCT_DAY_KEY).selectExpr(
            *PRODUCT_DAY_KEY,
            "1 AS entries",
            "sales_volume",
            "stock_quantity",
            "loaded_at AS last_loaded_at",
            "if(stock_quantity IS NULL, NULL, entry_id) AS stock_entry_id",
        )

    @staticmethod
    def _combine(existing_df: DataFrame, new_df: DataFrame) -> DataFrame:
        in_current_load = F.max(col("load_count").isNull().cast("bigint"))
        return (
            existing_df.unionByName(new_df, allowMissingColumns=True)
            .groupBy(*PRODUCT_DAY_KEY)
            .agg(
                F.sum("entries").alias("entries"),
                total("sales_volume").alias("sales_volume"),
                max_by("stock_quantity", "stock_entry_id").alias("stock_quantity"),
                (total("load_count") + in_current_load).alias("load_count"),
                F.max("last_loaded_at").alias("last_loaded_at"),
                F.max("stock_entry_id").alias("stock_entry_id"),
            )
        )


def _loaded_in_quarter(quarter_start: date) -> Column:
    start_literal = f"TIMESTAMP_NTZ '{quarter_start}'"
    return expr(
        f"loaded_at >= {start_literal} AND loaded_at < {start_literal} + INTERVAL 3 MONTHS"
    )
