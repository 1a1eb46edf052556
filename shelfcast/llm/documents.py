"""Corpus table definitions and document helpers shared by the operators."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, struct, to_json

from shelfcast.operators.columns import drop_null_rows, quoted
from shelfcast.sources.tables import Table

DOCUMENTS = Table(
    "documents",
    {
        "doc_id": "bigint",
        "text": "string",
        "lang": "string",
        "source": "string",
        "n_chars": "bigint",
    },
    extensible=True,
)
PAGES = Table("pages", {"page_id": "bigint", "url": "string", "html": "string"})
EMBEDDINGS = Table("embeddings", {"vec_id": "bigint"}, extensible=True)
LABELS = Table("labels", {"doc_id": "bigint"}, extensible=True)
CONVERSATIONS = Table(
    "conversations",
    {"conv_id": "bigint", "turn": "bigint", "role": "string", "text": "string"},
)


def make_unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column of `df`."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def deduplicate_documents(documents: DataFrame) -> DataFrame:
    """Drop rows with a null `doc_id` and deduplicate by `doc_id`, keeping the lexicographically greatest text.

    Ties are broken by keeping the row whose other columns are greatest when serialized as JSON.
    """
    row_number_col = make_unique_column_name(documents, "place")
    tiebreaker = struct(*map(quoted, documents.drop("text").columns))
    row_number = F.row_number().over(
        Window.partitionBy("doc_id").orderBy(desc("text"), to_json(tiebreaker).desc())
    )
    return (
        drop_null_rows(documents, "doc_id")
        .withColumn(row_number_col, row_number)
        .filter(col(row_number_col) == 1)
        .drop(row_number_col)
    )
