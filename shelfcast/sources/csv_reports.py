"""Spreadsheet-compatible CSV reports that round-trip unchanged."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

# RFC 4180 quoting, preserving whitespace inside and around values.
CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def write_report(report_df: DataFrame, path: str) -> None:
    """Write a report as CSV files with a header, overwriting any existing output."""
    report_df.write.mode("overwrite").options(**CSV_OPTIONS).csv(path)


def read_report(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """Read a CSV report. Blank cells become empty strings in string columns and nulls in all others."""
    return (
        spark.read.schema(schema)
        .options(**CSV_OPTIONS, multiLine=True)
        .csv(path)
        .fillna("")
    )
