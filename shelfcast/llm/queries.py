"""Corpus operators exposed as jobs over a data directory. Equivalent SQL, where possible, is stored alongside."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, crc32, lit, regexp_replace, sha2, trim

from shelfcast.llm.documents import DOCUMENTS, EMBEDDINGS, LABELS, PAGES
from shelfcast.llm.embedding_dedup import EmbeddingDedup
from shelfcast.llm.filter_audit import (
    FilterAudit,
    ExactDuplicateFilter,
    matches_pattern,
    is_repetitive,
    has_excessive_uppercase,
    is_too_short,
)
from shelfcast.llm.html_extraction import extract_articles
from shelfcast.llm.jaccard_join import JaccardJoin
from shelfcast.llm.language_id import LanguageIdentifier
from shelfcast.llm.language_model import LanguageModel
from shelfcast.llm.mixing import TemperatureMixer
from shelfcast.llm.packing import SequencePacker
from shelfcast.llm.sentence_pieces import PieceCodec
from shelfcast.llm.substring_dedup import SubstringDedup
from shelfcast.llm.tokenizer_files import (
    PIECE_MODEL_FILE,
    WORD_TOKENIZER_FILE,
    resolve_tokenizer_path,
)


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents into connected components, linking pairs with 3-word shingle Jaccard similarity >= 0.9."""
    return JaccardJoin(shingle_words=3, percent=90).components(
        DOCUMENTS.read(spark, data_dir)
    )


def document_likelihoods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a language model on six of seven folds and score every document."""
    documents = DOCUMENTS.read(spark, data_dir)
    is_held_out = _assign_fold(7) == 2
    model = LanguageModel.fit(documents.filter(~is_held_out))
    train_tokens = lit(model.n_tokens).cast("long").alias("train_tokens")
    return model.score(documents).select(
        "doc_id",
        is_held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        train_tokens,
        "base_score",
        "score",
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a language identifier on four of five folds and predict the language of every document."""
    documents = DOCUMENTS.read(spark, data_dir)
    is_held_out = _assign_fold(5) == 0
    predictions = LanguageIdentifier.fit(documents.filter(~is_held_out)).predict(
        documents
    )
    return predictions.select(
        "doc_id", is_held_out.alias("held_out"), "lang_pred", "score"
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate substrings of 20 or more words, and report word counts and the SHA-256 of the retained words."""
    deduplicated = SubstringDedup(window=20).remove_repeats(
        DOCUMENTS.read(spark, data_dir).select("doc_id", "text")
    )
    retained_words = trim(
        regexp_replace(coalesce("text", lit("")), r"\s{2,}|[\t-\r]", " ")
    )
    return deduplicated.select(
        "doc_id", "n_words", "n_removed", sha2(retained_words, 256).alias("kept_sha256")
    )


def page_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the article from each web page."""
    return extract_articles(PAGES.read(spark, data_dir))


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebalance sources by temperature sampling to the corpus word count, with at most four epochs per source."""
    return TemperatureMixer().draw(DOCUMENTS.read(spark, data_dir))


def near_duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster embeddings linked by cosine similarity >= 0.9, and keep one representative per cluster."""
    return EmbeddingDedup(threshold=0.9).components(EMBEDDINGS.read(spark, data_dir))


def document_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode each document as SentencePiece ids, and check that they decode to the original text."""
    documents = DOCUMENTS.read(spark, data_dir).select("doc_id", "text")
    return PieceCodec(
        spark, resolve_tokenizer_path(PIECE_MODEL_FILE, tokenizer_dir)
    ).encode(documents)


def filter_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report per-source removal counts, including labelled documents, for every ordering of five cleaning filters."""
    audit = FilterAudit(
        {
            "A": is_too_short(200),
            "B": is_repetitive(50),
            "C": has_excessive_uppercase(2),
            "D": matches_pattern("[#$%&*|]"),
            "E": ExactDuplicateFilter(),
        }
    )
    labels = LABELS.read(spark, data_dir).selectExpr(
        "doc_id", "quality = 1 AS good", "toxic = 1 AS toxic"
    )
    return audit.report(
        audit.verdicts(DOCUMENTS.read(spark, data_dir)), labels, separator=""
    )


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack documents into 2048-token sequences, and return each chunk's position and a checksum of its token ids."""
    packer = SequencePacker(capacity=2048, end_id=0)
    chunks = packer.cut(
        DOCUMENTS.read(spark, data_dir),
        resolve_tokenizer_path(WORD_TOKENIZER_FILE, tokenizer_dir),
    )
    return packer.pack(chunks.withColumn("ids_crc32", crc32("ids")).drop("ids"))


def _assign_fold(n_folds: int) -> Column:
    """Assign a fold from the CRC32 of `doc_id`, so that other tools can reproduce the split."""
    return crc32(col("doc_id").cast("string").cast("binary")) % n_folds
