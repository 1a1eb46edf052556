"""The column dictionary: a JSON object that maps column names to descriptions, updated through revisions."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    from_json,
    inline,
    lit,
    max_by,
    when,
)

from shelfcast.functions.json_text import description_entries
from shelfcast.operators.columns import create_literal_dataframe
from shelfcast.sources import files

# A dictionary has one entry per table column, so anything larger than this is rejected as invalid.
MAX_ENTRIES = 100_000


def parse_revisions(revisions_df: DataFrame) -> DataFrame:
    """Parse the JSON `body` of each `revision` into `entries`, which is null if the body is malformed."""
    return revisions_df.select(
        "revision", description_entries(col("body")).alias("entries")
    )


def get_latest_descriptions(parsed_df: DataFrame) -> DataFrame:
    """Return the `description` of each `column_name` from the latest revision that includes it, even if null."""
    entries_df = parsed_df.select("revision", inline("entries"))
    return entries_df.groupBy("column_name").agg(
        max_by("description", "revision").alias("description")
    )


def upsert_descriptions(
    existing_df: DataFrame, descriptions: Mapping[str, str]
) -> DataFrame:
    """Upsert descriptions into a dictionary. `action` records whether each entry was added, replaced or kept."""
    updates_df = create_literal_dataframe(
        existing_df.sparkSession,
        descriptions.items(),
        "column_name string, new_description string",
    )
    has_update = col("new_description").isNotNull()
    action = (
        when(~has_update, "kept").when(col("was_stored"), "replaced").otherwise("added")
    )
    return (
        existing_df.withColumn("was_stored", lit(True))
        .join(updates_df, "column_name", "full")
        .select(
            "column_name",
            col("description").alias("stored_description"),
            action.alias("action"),
            coalesce("new_description", "description").alias("description"),
        )
    )


def write_dictionary(dictionary_df: DataFrame, path: str) -> None:
    """Write (`column_name`, `description`) rows as one UTF-8 JSON object, sorted for deterministic output."""
    entries = dictionary_df.select("column_name", "description").take(MAX_ENTRIES + 1)
    if len(entries) > MAX_ENTRIES:
        raise ValueError(f"A column dictionary holds at most {MAX_ENTRIES} entries")
    files.write_json(dictionary_df.sparkSession, path, dict(sorted(entries)))


def read_dictionary(spark: SparkSession, path: str) -> DataFrame:
    """Read a dictionary file as (`column_name`, `description`) rows."""
    entries = from_json("value", "map<string,string>", {"mode": "FAILFAST"})
    return spark.read.text(path, wholetext=True).select(
        explode(entries).alias("column_name", "description")
    )


def with_column_comments(
    df: DataFrame, descriptions: Mapping[str, str | None]
) -> DataFrame:
    """Attach descriptions as column comments, which are preserved in Parquet files and catalogs."""
    commented_columns = {
        name: col(name).alias(name, metadata={"comment": comment})
        for name, comment in descriptions.items()
        if comment
    }
    return df.select([commented_columns.get(name, name) for name in df.columns])
