"""Test token counts against tiktoken, and the ledger's incremental updates against expected totals."""

import base64
import random

import pytest
import tiktoken

from shelfcast.llm.token_counts import (
    ENTRY_SCHEMA,
    SPLIT_PATTERN,
    TokenLedger,
    count_tokens,
)
from shelfcast.llm.tokenizer_files import RANK_FILES, resolve_tokenizer_path
from shelfcast.operators.columns import create_literal_dataframe
from shelfcast.sources import files
from tests.helpers import read_pandas, collect_sorted_rows
from tests.llm import corpora

TOKEN_COUNT_SCHEMA = (
    "doc_id long, source string, lang string, tokenizer string, n_tokens long"
)


def test_counts_match_tiktoken(spark, small_dir):
    rng = random.Random(0)
    random_texts = [
        "".join(rng.choices("ab's 1.é  \n\t\u00a0\u2003\x1c\x85😀", k=60))
        for _ in range(300)
    ]
    texts = [
        *corpora.EDGE_CASE_TEXTS,
        "<|endoftext|>",
        *random_texts,
        *read_pandas(small_dir, "documents").text,
    ]
    paths = [resolve_tokenizer_path(name) for name in RANK_FILES]
    expected = []
    for path in paths:
        ranks = {
            base64.b64decode(token): int(rank)
            for token, rank in map(bytes.split, path.read_bytes().splitlines())
        }
        encoding = tiktoken.Encoding(
            "plain", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
        )
        expected += [
            (n, path.stem, len(encoding.encode_ordinary(text or "")))
            for n, text in enumerate(texts)
        ]
    counts_df = count_tokens(
        corpora.with_conflicting_columns(corpora.make_documents_df(spark, texts)), paths
    )
    assert collect_sorted_rows(counts_df, "doc_id", "tokenizer", "n_tokens") == sorted(
        expected
    )


@pytest.mark.parametrize(
    "texts, expected",
    [([], []), ([None], [(0,)]), ([" " * 1_100_000 + "a"], [(1_100_000,)])],
)
def test_counts_handle_empty_input_null_text_and_long_whitespace(
    spark, texts, expected
):
    counts_df = count_tokens(
        corpora.make_documents_df(spark, texts), [resolve_tokenizer_path(RANK_FILES[0])]
    )
    assert collect_sorted_rows(counts_df, "n_tokens") == expected


def test_ledger_applies_inserts_updates_and_deletes(spark, tmp_path):
    ledger = TokenLedger(spark, str(tmp_path))
    assert ledger.apply("nothing") and collect_sorted_rows(ledger.totals()) == []
    initial_rows = [
        (1, "web", "en", "v1", 10),
        (1, "web", "en", "v2", 12),
        (2, "web", "en", "v1", 5),
    ]
    initial_rows += [
        (2, "web", "en", "v1", 5),
        (2, "web", "de", "v1", 4),
        (None, "web", "en", "v1", 9),
    ]
    initial_rows += [(3, None, None, "v1", 7), (4, "news", "fr", "v1", None)]
    ledger.apply(
        "first", create_literal_dataframe(spark, initial_rows, TOKEN_COUNT_SCHEMA)
    )
    assert collect_sorted_rows(ledger.totals()) == [
        (None, None, "v1", 1, 7),
        ("news", "fr", "v1", 1, 0),
        ("web", "en", "v1", 2, 15),
        ("web", "en", "v2", 1, 12),
    ]
    updates_df = create_literal_dataframe(
        spark,
        [(1, "web", "en", "v1", 11), (3, "web", "en", "v1", 7)],
        TOKEN_COUNT_SCHEMA,
    )
    ledger.apply(
        "second",
        updates_df,
        deleted=create_literal_dataframe(
            spark, [(4,), (4,), (99,), (None,)], "doc_id long"
        ),
    )
    assert collect_sorted_rows(ledger.totals()) == [
        ("web", "en", "v1", 3, 23),
        ("web", "en", "v2", 1, 12),
    ]
    ledger.apply(
        "third", deleted=create_literal_dataframe(spark, [(1,), (4,)], "doc_id long")
    )
    assert collect_sorted_rows(ledger.totals()) == [("web", "en", "v1", 2, 12)]
    assert not TokenLedger(spark, str(tmp_path)).apply("second", updates_df)
    assert collect_sorted_rows(ledger.totals()) == [("web", "en", "v1", 2, 12)]


def test_batch_commits_exactly_once_despite_failure_and_concurrent_writer(
    spark, tmp_path, monkeypatch
):
    ledger = TokenLedger(spark, str(tmp_path))
    concurrent_ledger = TokenLedger(spark, str(tmp_path))
    original_publish = files.publish_json
    entries_df = create_literal_dataframe(
        spark, [(1, "web", "en", "v1", 10, 1)], ENTRY_SCHEMA
    )

    def fail_before_commit(*_):
        raise OSError("lost before the commit")

    def publish_after_concurrent_commit(*args):
        monkeypatch.setattr(files, "publish_json", original_publish)
        concurrent_ledger.post(
            "rival",
            create_literal_dataframe(
                spark, [(2, "web", "en", "v1", 5, 1)], ENTRY_SCHEMA
            ),
        )
        original_publish(*args)

    monkeypatch.setattr(files, "publish_json", fail_before_commit)
    with pytest.raises(OSError):
        ledger.post("batch", entries_df)
    assert collect_sorted_rows(ledger.totals()) == []
    monkeypatch.setattr(files, "publish_json", publish_after_concurrent_commit)
    assert ledger.post("batch", entries_df) and not concurrent_ledger.post(
        "batch", entries_df
    )
    assert collect_sorted_rows(concurrent_ledger.totals()) == [
        ("web", "en", "v1", 2, 15)
    ]
