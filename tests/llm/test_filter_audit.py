"""Test the filter audit against a reference that applies the filters to synthetic documents in every order."""

import itertools
import random
import re
from collections import Counter

import pytest
from pyspark.sql.functions import col

from shelfcast.llm import queries
from shelfcast.llm.filter_audit import FilterAudit, ExactDuplicateFilter, is_too_short
from shelfcast.plans import get_expected_sql
from tests.helpers import assert_matches_sql, physical_plan, collect_sorted_rows
from tests.llm import corpora


def reference_failed_filters(doc_id, text, documents):
    words = corpora.split_words(text)
    failed_by_filter = {
        "A": len(words) < 200,
        "B": 100 * len(set(words)) < 50 * len(words),
        "C": 100 * len(re.findall("[A-Z]", text)) > 2 * len(text),
        "D": re.search("[#$%&*|]", text),
        "E": any(
            None not in (other_id, doc_id)
            and other_id < doc_id
            and (other_text or "") == text
            for other_id, other_text, *_ in documents
        ),
    }
    return {name for name, failed in failed_by_filter.items() if failed}


def brute_force_filter_audit(documents, good_ids, toxic_ids):
    filter_results = [
        (source or "", doc_id, reference_failed_filters(doc_id, text or "", documents))
        for doc_id, text, _, source, _ in documents
    ]
    rows, shapley = [], Counter()
    for group, order in itertools.product(
        {group for group, *_ in filter_results}, itertools.permutations("ABCDE")
    ):
        remaining, already_removed = [
            (doc_id, failures)
            for source, doc_id, failures in filter_results
            if source == group
        ], []
        for step, name in enumerate(order, 1):
            removed, remaining = [doc for doc in remaining if name in doc[1]], [
                doc for doc in remaining if name not in doc[1]
            ]
            n_redundant = sum(name in failures for _, failures in already_removed)
            n_exclusive = sum(failures == {name} for _, failures in removed)
            removed_per_label = [
                sum(doc_id in labeled_ids for doc_id, _ in removed)
                for labeled_ids in (good_ids, toxic_ids)
            ]
            rows.append(
                (
                    group,
                    "".join(order),
                    step,
                    len(remaining),
                    len(removed),
                    n_redundant,
                    n_exclusive,
                    *removed_per_label,
                    name,
                )
            )
            already_removed += removed
            shapley[group, name] += len(removed)
    return sorted((*row[:-1], shapley[row[0], row[-1]], row[-1]) for row in rows)


def test_report_matches_brute_force(spark, tmp_path):
    rng = random.Random(0)

    def make_text():
        words = corpora.prose(
            rng, rng.choice([5, 199, 200, 400]), rng.choice([3, 130, 5000])
        )
        return " ".join(
            [*words[:-1], rng.choice(["end", "#", "LOUD" * rng.randrange(1, 20)])]
        )

    texts = [
        *corpora.EDGE_CASE_TEXTS,
        "a a b b",
        "A" + "é" * 49,
        "long " * 200_000,
        *(make_text() for _ in range(120)),
    ]
    documents = [
        (n - 50, rng.choice(texts), "en", rng.choice(["web", "web", "", None, "b"]), 0)
        for n in range(300)
    ]
    documents += [documents[0], documents[299], (None, texts[3], None, "lone", None)]
    labels = [
        (doc_id, rng.choice([0, 1, None]), rng.choice([0, 1, None]))
        for doc_id in [*range(0, 400, 2), 4, 4, None]
    ]
    corpora.with_conflicting_columns(corpora.make_df(spark, documents)).drop(
        "a.b"
    ).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    good_ids, toxic_ids = (
        {row[0] for row in labels if row[column] == 1} - {None} for column in (1, 2)
    )
    assert collect_sorted_rows(
        queries.filter_interactions(spark, str(tmp_path))
    ) == brute_force_filter_audit(documents, good_ids, toxic_ids)


def test_report_for_explicit_order_matches_hand_computed_values(spark):
    documents_df = corpora.with_conflicting_columns(
        corpora.make_documents_df(spark, ["x", "x y z", "y", "y z w", None])
    )
    audit = FilterAudit({"short": is_too_short(2), "has x": col("text").contains("x")})
    report_df = audit.report(audit.verdicts(documents_df), orders=[["has x", "short"]])
    assert collect_sorted_rows(report_df) == [
        ("web", "has x,short", 1, 3, 2, 0, 1, 3, "has x"),
        ("web", "has x,short", 2, 1, 2, 1, 2, 5, "short"),
    ]
    with pytest.raises(ValueError, match="at most once"):
        audit.report(audit.verdicts(documents_df), orders=[["short", "short"]])


def test_empty_input_returns_empty_report(spark):
    audit = FilterAudit({"copy": ExactDuplicateFilter()})
    assert (
        audit.report(audit.verdicts(corpora.make_documents_df(spark, []))).collect()
        == []
    )


def test_query_matches_expected_sql_without_python_udfs_or_cross_joins(
    spark, medium_dir
):
    report_df = queries.filter_interactions(spark, medium_dir)
    assert not re.search("Python|Arrow|Cartesian|NestedLoop", physical_plan(report_df))
    assert_matches_sql(
        report_df, medium_dir, get_expected_sql(queries.filter_interactions)
    )
