"""Test temperature weights against closed-form values, and samples against their token budgets."""

import math
import random

import pytest
from pyspark.sql.functions import explode, lit, pmod

from shelfcast.llm.mixing import TemperatureMixer
from shelfcast.operators.columns import create_literal_dataframe
from tests.helpers import assert_same_rows, collect_sorted_rows
from tests.llm import corpora

SCHEMA = "doc_id long, source string, text string"


@pytest.mark.parametrize(
    "mixer, exponent, small_weight",
    [
        (TemperatureMixer(target_entropy=2 - 0.75 * math.log2(3)), 0.5, 0.25),
        (TemperatureMixer(target_entropy=1, max_epochs=2.5), 0.5, 0.25),
        (TemperatureMixer(target_entropy=9, max_epochs=5), 0.0, 0.5),
        (TemperatureMixer(target_entropy=0), 1.0, 0.1),
    ],
)
def test_exponent_meets_target_entropy_or_epoch_limit(
    spark, mixer, exponent, small_weight
):
    sources_df = create_literal_dataframe(
        spark, [("big", 900), ("small", 100)], "source string, source_tokens long"
    )
    weights = {"big": 1 - small_weight, "small": small_weight}
    expected = [
        (name, exponent, weight, round(1000 * weight))
        for name, weight in weights.items()
    ]
    assert_same_rows(
        mixer.budgets(sources_df).drop("source_tokens").collect(), expected
    )


def test_rejects_budget_exceeding_epoch_limit(spark):
    sources_df = create_literal_dataframe(
        spark, [("only", 10)], "source string, source_tokens long"
    )
    with pytest.raises(ValueError, match="epochs"):
        TemperatureMixer(total_tokens=41).budgets(sources_df)


def test_sampling_fills_each_budget_epoch_by_epoch(spark):
    rng = random.Random(0)
    sources = ["hot"] * 900 + ["mild"] * 150 + [None] * 70
    rows = [
        (n, source, "w " * rng.randrange(1, 40)) for n, source in enumerate(sources)
    ]
    documents_df = corpora.with_conflicting_columns(
        corpora.make_df(spark, rows, SCHEMA)
    )
    sampled = (
        TemperatureMixer()
        .draw(documents_df)
        .toPandas()
        .sort_values("position")
        .fillna({"source": ""})
    )
    for source, samples in sampled.groupby("source"):
        (budget,), source_doc_ids = set(samples.budget), {
            n for n, row_source, _ in rows if (row_source or "") == source
        }
        assert abs(samples.n_tokens.sum() - budget) <= 20
        assert list(samples.position * budget) == pytest.approx(
            list(samples.n_tokens.cumsum() - samples.n_tokens / 2)
        )
        *full_epochs, last_epoch = (
            list(epoch.doc_id) for _, epoch in samples.groupby("epoch")
        )
        assert len(full_epochs) == budget // sum(
            len(rows[n][2].split()) for n in source_doc_ids
        )
        assert bool(full_epochs) == (source != "hot")
        assert all(
            sorted(epoch) == sorted(source_doc_ids)
            and epoch[: len(last_epoch)] != last_epoch
            for epoch in full_epochs
        )
        assert (
            len(set(last_epoch)) == len(last_epoch)
            and set(last_epoch) <= source_doc_ids
        )

    def sample_with_seed(seed):
        return collect_sorted_rows(
            TemperatureMixer(seed=seed).draw(documents_df.repartition(7)),
            "doc_id",
            "epoch",
        )

    assert (
        sample_with_seed(0)
        == sorted(zip(sampled.doc_id, sampled.epoch))
        != sample_with_seed(1)
    )


def test_sampling_handles_edge_case_rows(spark):
    rows = [
        (1, "a", None),
        (2, "b", " "),
        (None, "a", "x"),
        (3, "c", "x y"),
        (3, "c", "x y"),
        (3, "d", "x"),
    ]
    documents_df = corpora.make_df(spark, [*rows, (4, "c", "w " * 100_000)], SCHEMA)
    assert collect_sorted_rows(
        TemperatureMixer().draw(documents_df), "doc_id", "epoch", "n_tokens"
    ) == [(3, 0, 2), (4, 0, 100_000)]
    assert TemperatureMixer().draw(documents_df, tokens=lit(0)).collect() == []


def test_sampling_matches_sequential_block_scan_of_each_source(spark):
    rng = random.Random(5)
    mixer = TemperatureMixer(target_entropy=1, total_tokens=600)
    rows = [
        (n, "small" if n < 20 else "big", "w " * rng.randrange(1, 10))
        for n in range(99)
    ]
    documents_df = corpora.make_df(spark, rows, SCHEMA)
    expected = []
    blocks_df = documents_df.withColumns(
        {"block": pmod(mixer._lot("doc_id"), 10), "epoch": explode(lit([*range(6)]))}
    )
    shuffle_keys = [
        mixer._lot("source", "epoch", "block"),
        mixer._lot("epoch", "doc_id"),
    ]
    tokens_read = {"small": 0, "big": 0}
    for source, epoch, _, _, doc_id, text in collect_sorted_rows(
        blocks_df, "source", "epoch", *shuffle_keys, "doc_id", "text"
    ):
        if (midpoint := tokens_read[source] + len(text.split()) / 2) < 300:
            expected.append((doc_id, epoch, midpoint / 300))
        tokens_read[source] += len(text.split())
    assert_same_rows(
        collect_sorted_rows(mixer.draw(documents_df), "doc_id", "epoch", "position"),
        expected,
    )
