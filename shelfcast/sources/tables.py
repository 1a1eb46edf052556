"""The input tables and their declared schemas."""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import trunc
from pyspark.sql.types import StructType

from shelfcast.errors import SchemaError
from shelfcast.session import session_setting
from shelfcast.sources import files

# (stored, declared) type pairs that differ only in how the writer annotated them.
COMPATIBLE_TYPES = {("timestamp", "timestamp_ntz")}

# Maximum number of monthly files a task writes concurrently. Beyond that, the remaining rows are sorted by month.
MAX_OPEN_MONTHS = 64


@dataclass(frozen=True)
class Table:
    """A Parquet table stored in a data folder as `<name>.parquet` (a single file or a folder of files).

    Reading an `extensible` table also returns any stored columns that are not in the declared schema.
    """

    name: str
    columns: Mapping[str, str]
    extensible: bool = False

    @property
    def schema(self) -> str:
        """The declared schema as a DDL string."""
        return ", ".join(f"`{name}` {dtype}" for name, dtype in self.columns.items())

    def only(self, *names: str) -> "Table":
        """Return a copy of the table definition with only the given columns."""
        return Table(self.name, {name: self.columns[name] for name in names})

    def check(self, actual_schema: StructType) -> None:
        """Raise `SchemaError` if a declared column is missing or has an incompatible type."""
        actual_types = {
            field.name: field.dataType.simpleString() for field in actual_schema
        }
        errors = [
            f"{name} is {actual_types.get(name, 'missing')}, expected {dtype}"
            for name, dtype in self.columns.items()
            if actual_types.get(name) != dtype
            and (actual_types.get(name), dtype) not in COMPATIBLE_TYPES
        ]
        if errors:
            raise SchemaError(f"Table {self.name}: {'; '.join(errors)}")

    def read(self, spark: SparkSession, data_dir: str) -> DataFrame:
        """Read the table with its declared schema, validating first because Spark reads missing columns as nulls."""
        raw_df = spark.read.parquet(self._path(data_dir))
        self.check(raw_df.schema)
        if self.extensible:
            return raw_df.select(*self.columns, *raw_df.drop(*self.columns).columns)
        return spark.read.schema(self.schema).parquet(self._path(data_dir))

    def stream(
        self, spark: SparkSession, folder: str, files_per_batch: int | None = None
    ) -> DataFrame:
        """Stream Parquet files from a folder and its subfolders, oldest first, using the declared schema."""
        rate_limit_options = (
            {"maxFilesPerTrigger": files_per_batch} if files_per_batch else {}
        )
        return (
            spark.readStream.schema(self.schema)
            .options(recursiveFileLookup=True, **rate_limit_options)
            .parquet(folder)
        )

    def _path(self, data_dir: str) -> str:
        return files.join(data_dir, f"{self.name}.parquet")


def replace_table(rows: DataFrame, path: str) -> DataFrame:
    """Overwrite a Parquet table with the given rows and read it back."""
    rows.write.mode("overwrite").parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def replace_monthly_table(rows: DataFrame, path: str, day: str) -> DataFrame:
    """Like `replace_table`, but partition a dense daily table by `month_start` to enable partition pruning."""
    with_month_df = rows.withColumn("month_start", trunc(day, "month"))
    with session_setting(
        rows.sparkSession, "spark.sql.maxConcurrentOutputFileWriters", MAX_OPEN_MONTHS
    ):
        with_month_df.write.parquet(path, "overwrite", partitionBy="month_start")
    if not files.list_file_names(rows.sparkSession, path):
        # An empty partitioned write creates no data files, so readers could not infer the schema.
        return replace_table(rows.limit(0), path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path).drop("month_start")


INVENTORY_LOG = Table(
    "inventory_log",
    {
        "entry_id": "bigint",
        "loaded_at": "timestamp_ntz",
        "received_date": "date",
        "product_id": "string",
        "product": "string",
        "category": "string",
        "sub_category": "string",
        "unit_of_measurement": "string",
        "storage_recommendation": "string",
        "shelf_life_days": "int",
        "maximum_days_on_sale": "int",
        "expiration_status": "string",
        "supplier_id": "string",
        "supplier": "string",
        "supplier_rating": "double",
        "distance_km": "string",
        "moq": "int",
        "lead_time": "int",
        "delivery_lag": "int",
        "lpo": "date",
        "sales_volume": "double",
        "sales_demand": "string",
        "stock_quantity": "double",
        "min_stock": "int",
        "max_stock": "int",
        "reorder_point": "int",
        "inventory_turnover_rate": "double",
        "doi_inventory_turnover": "double",
        "in_season": "boolean",
        "is_holiday": "boolean",
        "is_weekend": "boolean",
        "day_classification": "string",
        "temperature_classification": "string",
        "precipitation_classification": "string",
        "wind_classification": "string",
        "weather_severity": "string",
    },
)

# Ingestion metadata columns of the inventory log; all others are business columns.
LOAD_METADATA_COLUMNS = ("entry_id", "loaded_at")

PRODUCT_DAY_KEY = ("product_id", "received_date")

DEMAND_PANEL = Table(
    "demand_panel",
    {
        "unique_id": "string",
        "ds": "date",
        "y": "double",
        "stock_quantity": "double",
        "category": "string",
        "sub_category": "string",
        "shelf_life_days": "int",
        "in_season": "boolean",
        "is_holiday": "boolean",
    },
)

# Panel columns that hold product attributes rather than daily values.
STATIC_COLUMNS = ("category", "sub_category", "shelf_life_days")

PRODUCT_OFFERS = Table(
    "product_offers",
    {
        "offer_id": "bigint",
        "product_id": "string",
        "product": "string",
        "category": "string",
        "sub_category": "string",
        "supplier_id": "string",
        "supplier": "string",
        "seasonality": "array<string>",
        "shelf_life_days": "int",
        "min_stock": "int",
        "max_stock": "int",
        "reorder_point": "int",
        "distance_km": "int",
        "supplier_rating": "double",
    },
)

PRODUCT_SEASONS = Table(
    "product_seasons", {"product_id": "string", "seasonality": "string"}
)

# Models whose predictions come from the external forecasting system, in tie-breaking order.
DELIVERED_MODELS = ("linear", "ridge", "rf", "xgb")

# Both tables may include extra models. Forecasts may also include interval bounds, `<model>_lo_90` and `<model>_hi_90`.
MODEL_FORECASTS = Table(
    "model_forecasts",
    {"unique_id": "string", "ds": "date", **dict.fromkeys(DELIVERED_MODELS, "double")},
    extensible=True,
)
BACKTEST_FORECASTS = Table(
    "backtest_forecasts",
    {
        "unique_id": "string",
        "ds": "date",
        "cutoff": "date",
        "y": "double",
        **dict.fromkeys(DELIVERED_MODELS, "double"),
    },
    extensible=True,
)

RUN_CONFIGS = Table(
    "run_configs",
    {
        "run_id": "string",
        "experiment_name": "string",
        "run_name": "string",
        "started_at": "timestamp_ntz",
        "params": "string",
    },
)

WEATHER_DAYS = Table(
    "weather_days",
    {
        "ds": "date",
        "daily_average_temperature_c": "double",
        "daily_total_precipitation_mm": "double",
        "daily_average_wind_speed_mps": "double",
        "temperature_classification": "string",
        "precipitation_classification": "string",
        "wind_classification": "string",
        "weather_severity": "string",
        "day_classification": "string",
        "is_weekend": "boolean",
        "is_holiday": "boolean",
    },
)

DELIVERY_CAPACITY = Table("delivery_capacity", {"ds": "date", "max_products": "int"})

COLUMN_DOCS = Table("column_docs", {"revision": "bigint", "body": "string"})
