"""Parse and apply the planners' season sheet, which lists the months each product is in season."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_position,
    bit_get,
    bit_or,
    call_function,
    coalesce,
    col,
    explode,
    lit,
)
from pyspark.sql.types import ArrayType

from shelfcast.functions.dates import MONTH_NAMES
from shelfcast.functions.text import list_items
from shelfcast.operators.columns import drop_null_rows, require_columns


def resolve_sheet_id_column(sheet: DataFrame) -> str:
    """Return the sheet's ID column, `unique_id` or `product_id`. Raise if it has neither or lacks `seasonality`."""
    id_column = "unique_id" if "unique_id" in sheet.columns else "product_id"
    require_columns(sheet, [id_column, "seasonality"])
    return id_column


def explode_season_months(sheet: DataFrame) -> DataFrame:
    """Explode the sheet to one (`unique_id`, `month_name`) row per item, keeping duplicates and original spelling.

    `seasonality` may be a free-text string or an array.
    """
    id_column = resolve_sheet_id_column(sheet)
    is_array = isinstance(sheet.schema["seasonality"].dataType, ArrayType)
    month_names = list_items(
        array_join("seasonality", ",") if is_array else col("seasonality")
    )
    return drop_null_rows(sheet, id_column).select(
        col(id_column).alias("unique_id"), explode(month_names).alias("month_name")
    )


def with_season_flag(
    panel: DataFrame, sheet: DataFrame, unlisted: bool = False
) -> DataFrame:
    """Set `in_season` on each panel row from the sheet. Products with no listed months default to `unlisted`.

    Each product's months are first aggregated into one bitmask, so the join cannot duplicate panel rows.
    """
    month = array_position(lit(list(MONTH_NAMES)), col("month_name")).cast("int")
    month_bit = call_function("shiftleft", lit(1), month)
    season_masks = (
        explode_season_months(sheet)
        .groupBy("unique_id")
        .agg(bit_or(month_bit).alias("_months"))
    )
    in_season = coalesce(bit_get("_months", F.month("ds")) == 1, lit(unlisted))
    return (
        panel.join(season_masks, "unique_id", "left")
        .withColumn("in_season", in_season)
        .drop("_months")
    )
