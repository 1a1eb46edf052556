"""Test each stage of the corpus pipeline on synthetic documents with known data quality issues."""

import random
from collections import Counter

import sentencepiece

import corpus_pipeline
from shelfcast.llm.tokenizer_files import PIECE_MODEL_FILE, resolve_tokenizer_path
from shelfcast.sources.workspace import materialize_as_parquet
from tests.helpers import collect_sorted_rows
from tests.llm import corpora


def test_each_stage_processes_previous_stage_output(spark):
    rng = random.Random(0)

    def generate_text(n_words):
        return " ".join("".join(rng.choices("abcdefgh", k=4)) for _ in range(n_words))

    repeated_passage = generate_text(60)
    unique_suffix = generate_text(200)
    clean_docs = {n: generate_text(100) for n in range(40)} | {
        40: f"{generate_text(200)}\n{repeated_passage}",
        41: generate_text(30_000),
    }
    overlapping_docs = {
        50: f"{repeated_passage}\n{unique_suffix}",
        51: repeated_passage,
    }
    duplicate_docs = {
        60: clean_docs[1],
        61: clean_docs[2].upper(),
        62: clean_docs[3] + " more",
    }
    invalid_docs = {70: None, 71: "", 72: "12 34 !!"}
    rows = [
        (
            n,
            text,
            "en" if n % 5 else None,
            None if 30 <= n < 40 else "web",
            len(text or ""),
        )
        for n, text in (
            clean_docs | overlapping_docs | duplicate_docs | invalid_docs
        ).items()
    ]
    rows += [
        rows[0],
        (None, generate_text(20), "en", "web", None),
        (73, "只有 漢字", None, "web", 5),
    ]
    documents_df = corpora.with_conflicting_columns(corpora.make_df(spark, rows))
    stage_outputs = []
    input_dtypes = documents_df.dtypes
    for name, stage in corpus_pipeline.STAGES:
        assert documents_df.dtypes == input_dtypes + [
            ("epoch", "int"),
            ("position", "double"),
        ] * (name == "sentencepiece")
        documents_df = materialize_as_parquet(stage(spark, documents_df, ""))
        stage_outputs.append(sorted(documents_df.collect(), key=lambda row: row.doc_id))
    identified, deduplicated, substring_deduplicated, mixed, encoded = stage_outputs

    assert [row.doc_id for row in identified] == [
        *clean_docs,
        *overlapping_docs,
        *duplicate_docs,
    ]
    assert [row.doc_id for row in deduplicated] == [*clean_docs, *overlapping_docs]
    expected_texts = clean_docs | {50: unique_suffix}
    assert [(row.doc_id, row.text, row.n_chars) for row in substring_deduplicated] == [
        (n, text, len(text)) for n, text in expected_texts.items()
    ]
    sample_counts = Counter(row.doc_id for row in mixed)
    assert {sample_counts[n] for n in range(30, 40)} == {4} and max(
        sample_counts[n] for n in range(30)
    ) == 1
    reference_tokenizer = sentencepiece.SentencePieceProcessor(
        model_file=str(resolve_tokenizer_path(PIECE_MODEL_FILE))
    )
    assert [reference_tokenizer.decode(row.piece_ids) for row in encoded] == [
        expected_texts[row.doc_id] for row in mixed
    ]
    assert all(row.round_trip and row["a.b"] == row.row == "extra" for row in encoded)
    epochs = [
        row.epoch
        for row in sorted(encoded, key=lambda row: row.position)
        if row.source is None
    ]
    assert epochs == sorted([0, 1, 2, 3] * 10)


def test_corrects_language_labels_and_drops_labelled_gibberish(spark):
    rng = random.Random(0)
    alphabets = {"en": "aelmn", "fr": "iouqx", "junk": "lmnlmnbcd"}

    def generate_text(language):
        return " ".join(
            "".join(rng.choices(alphabets[language], k=5)) for _ in range(60)
        )

    cases = [(name, name) for name in ["en", "fr"] * 20] + [
        ("fr", "en"),
        ("fr", None),
        ("junk", "en"),
    ]
    rows = [
        (n, generate_text(language), label, "a", 0)
        for n, (language, label) in enumerate(cases)
    ]
    rows += [(43, *rows[42][1:]), (*rows[0][:3], "b", 0), (*rows[0][:3], None, 0)]
    identified_df = corpus_pipeline.identify_languages(
        spark, corpora.make_df(spark, rows), ""
    )
    expected = [
        (n, language, "a" if n else "b") for n, (language, _) in enumerate(cases[:-1])
    ]
    assert collect_sorted_rows(identified_df, "doc_id", "lang", "source") == expected


def test_empty_corpus_produces_empty_output(spark, tmp_path):
    corpora.make_documents_df(spark, []).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
