"""Training corpus pipeline: language identification, near-duplicate and substring dedup, source mixing, tokenization.

Each stage takes a session, the previous stage's output and the data directory. All but the last preserve their input
columns, including extra ones, and empty input produces empty output. The first four drop rows with a null `doc_id`
and treat rows with the same `doc_id` as one document; see `documents.deduplicate_documents`.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, lit, max_by, struct, when, xxhash64

from shelfcast.llm.documents import (
    DOCUMENTS,
    deduplicate_documents,
    make_unique_column_name,
)
from shelfcast.llm.jaccard_join import JaccardJoin
from shelfcast.llm.language_id import UNDETERMINED_LANGUAGE, LanguageIdentifier
from shelfcast.llm.mixing import TemperatureMixer
from shelfcast.llm.sentence_pieces import PieceCodec
from shelfcast.llm.substring_dedup import SubstringDedup
from shelfcast.llm.tokenizer_files import PIECE_MODEL_FILE, resolve_tokenizer_path
from shelfcast.operators.columns import quoted
from shelfcast.sources.workspace import materialize_as_parquet

MIN_LANGUAGE_SCORE = 0.5
MIN_FAMILIARITY_SCORE = 0.3

# Shorter repeats are mostly common phrases and single lines, which should not be removed.
MIN_REPEAT_WORDS = 50

SAMPLE_ORDER_COLUMNS = ("epoch", "position")


def identify_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents confidently classified as one of the labelled languages, and set `lang` to the prediction.

    Texts are hashed into two folds, each scored by a model trained on the other, so neither a text's own label nor
    that of an exact duplicate leaks into its prediction. Texts that are null, have no letters or match no language
    are dropped, as is a whole fold if the other has no labels. A document with multiple rows gets its
    highest-scoring accepted language.
    """
    in_first_fold = xxhash64("text") < 0
    folds = [docs.filter(in_first_fold), docs.filter(~in_first_fold)]
    first_preds, second_preds = (
        LanguageIdentifier.fit(train_df).predict(holdout_df)
        for holdout_df, train_df in (folds, folds[::-1])
    )
    is_confident = (col("score") >= MIN_LANGUAGE_SCORE) & (
        col("familiarity") >= MIN_FAMILIARITY_SCORE
    )
    accepted_df = first_preds.union(second_preds).filter(
        (col("lang_pred") != UNDETERMINED_LANGUAGE) & is_confident
    )
    lang_col = make_unique_column_name(docs, "language")
    languages_df = accepted_df.groupBy("doc_id").agg(
        max_by("lang_pred", struct("score", "lang_pred")).alias(lang_col)
    )
    return _select_matching_columns(
        docs,
        deduplicate_documents(docs)
        .join(languages_df, "doc_id")
        .withColumn("lang", col(lang_col)),
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the smallest `doc_id` in each cluster of near duplicates.

    Documents are linked at 80% Jaccard similarity of their five-word shingles. Texts without words are always kept.
    """
    representatives_df = (
        JaccardJoin(shingle_words=5, percent=80)
        .components(docs)
        .filter("doc_id = component_id")
    )
    return _select_matching_columns(
        docs,
        deduplicate_documents(docs).join(representatives_df, "doc_id", "left_semi"),
    )


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep only the first occurrence of each long passage, and drop documents whose words are all removed."""
    packed_df = docs.select(
        "doc_id", "text", struct("*").withField("text", lit("")).alias("row")
    )
    deduped_df = SubstringDedup(window=MIN_REPEAT_WORDS).remove_repeats(packed_df)
    n_chars = when(col("n_removed") > 0, length("text")).otherwise(col("row.n_chars"))
    updated_row = (
        col("row").withField("text", col("text")).withField("n_chars", n_chars)
    )
    return (
        deduped_df.filter("n_removed = 0 OR n_removed < n_words")
        .select(updated_row.alias("row"))
        .select("row.*")
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Rebalance sources by temperature sampling, with one row per sample. Documents without words are never sampled.

    Adds `epoch` and `position`, a sort key from 0 to 1 that interleaves the sources evenly for training. Existing
    columns with these names are overwritten.
    """
    samples_df = TemperatureMixer().draw(docs).select("doc_id", *SAMPLE_ORDER_COLUMNS)
    unique_docs = deduplicate_documents(docs).drop(*SAMPLE_ORDER_COLUMNS)
    return unique_docs.join(samples_df, "doc_id").select(
        *map(quoted, unique_docs.columns), *SAMPLE_ORDER_COLUMNS
    )


def encode_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each text with its SentencePiece ids and flag whether they round-trip. Null text is treated as empty."""
    return PieceCodec(spark, resolve_tokenizer_path(PIECE_MODEL_FILE)).encode(docs)


STAGES = [
    ("language_id", identify_languages),
    ("ngram_jaccard_join", drop_near_duplicates),
    ("substring_dedup", cut_repeated_passages),
    ("source_mixing", mix_sources),
    ("sentencepiece", encode_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`, materializing each stage's output as Parquet."""
    # Fail fast if the tokenizer model is missing, rather than after four stages.
    resolve_tokenizer_path(PIECE_MODEL_FILE)
    docs = DOCUMENTS.read(spark, sf_dir)
    for _, stage in STAGES:
        docs = materialize_as_parquet(stage(spark, docs, sf_dir))
    return docs


def _select_matching_columns(docs: DataFrame, df: DataFrame) -> DataFrame:
    return df.select([quoted(name) for name in docs.columns])
