"""Tests for persisted job outputs, idempotent reruns and failure recovery."""

import json
from datetime import date
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from shelfcast import cli
from shelfcast.errors import ArtifactError, SchemaError
from shelfcast.forecasting.autoregression import Autoregression
from shelfcast.forecasting.run_store import RunStore
from shelfcast.operators.replenishment import POLICY_DESCRIPTIONS
from shelfcast.plans.catalog import JOBS
from shelfcast.sources import workspace
from shelfcast.sources.csv_reports import read_report, write_report
from shelfcast.sources.merged_table import MergedTable
from shelfcast.sources.tables import INVENTORY_LOG, PRODUCT_SEASONS
from tests import awkward_tables
from tests.helpers import read_pandas, collect_sorted_rows


def read_stored_table(spark, *path_parts):
    return spark.read.parquet(str(Path(*path_parts)))


@pytest.mark.parametrize(
    ("columns", "fault"),
    [
        (["'a' AS product_id"], "seasonality is missing"),
        (["1 AS product_id", "'' AS seasonality"], "product_id is int"),
    ],
)
def test_read_validates_schema(spark, tmp_path, columns, fault):
    spark.range(1).selectExpr(*columns).write.parquet(
        str(tmp_path / "product_seasons.parquet")
    )
    with pytest.raises(SchemaError, match=fault):
        PRODUCT_SEASONS.read(spark, str(tmp_path))


def test_cluster_without_checkpoint_dir_raises():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        workspace.get_shared_folder(SimpleNamespace(conf={}, sparkContext=context))


def test_ingest_is_idempotent_and_processes_or_quarantines_every_record(
    spark, awkward_dir, tmp_path
):
    first_run, second_run = (
        collect_sorted_rows(JOBS["inventory_ingest"](spark, awkward_dir, str(tmp_path)))
        for _ in range(2)
    )
    log_df = INVENTORY_LOG.read(spark, awkward_dir)
    processed_df = read_stored_table(spark, tmp_path, "processed")
    quarantine_df = read_stored_table(spark, tmp_path, "quarantine")
    assert (
        first_run == second_run
        and processed_df.count() + quarantine_df.count() == log_df.count()
    )
    assert dict(processed_df.dtypes) == {**INVENTORY_LOG.columns, "distance_km": "int"}
    assert set(collect_sorted_rows(quarantine_df.drop("reject_reason"))) <= set(
        collect_sorted_rows(log_df)
    )


def test_split_overwrites_both_tables(spark, awkward_dir, tmp_path):
    for cutoff in (date(2025, 5, 10), date(2030, 1, 1)):
        JOBS["train_compare_split"](spark, awkward_dir, str(tmp_path), cutoff)
    panel_df = JOBS["panel_integrity"](spark, awkward_dir)
    assert (
        read_stored_table(spark, tmp_path, "compare").isEmpty()
        and len(panel_df.columns) == 34
    )
    assert collect_sorted_rows(
        read_stored_table(spark, tmp_path, "train"), *panel_df.columns
    ) == collect_sorted_rows(panel_df)


def test_feature_table_is_numeric_and_has_column_comments(spark, awkward_dir, tmp_path):
    JOBS["feature_table_build"](
        spark, awkward_dir, str(tmp_path), date(2025, 1, 1), service_factor=2.0
    )
    features_df = read_stored_table(spark, tmp_path, "features")
    descriptions = json.loads(
        (tmp_path / "feature_columns.json").read_text(encoding="utf-8")
    )
    assert [name for name, dtype in features_df.dtypes if dtype == "string"] == [
        "product_id"
    ]
    assert {("distance_km", "int"), ("lpo", "date"), ("in_season", "boolean")} <= set(
        features_df.dtypes
    )
    assert (
        features_df.schema["safety_stock"].metadata["comment"]
        == descriptions["safety_stock"]
    )
    assert features_df.where(
        "safety_stock <> 2 * std_demand_lead_time OR year > 2024"
    ).isEmpty()
    assert (tmp_path / "features" / "month_start=2024-12-01").is_dir()


def test_column_dictionary_applies_revisions_in_order(spark, tmp_path):
    # Synthetic revisions; the third is deliberately truncated.
    bodies = [
        '{"moq": "Old", "lpo": "Kept?", "rop": null}',
        '{"moq": "A", "moq": "\\u00b0C\\n★", "MOQ": ""}',
        '{"moq": "Lo',
        None,
        '{"lpo": null}',
    ]
    revisions = [
        {"revision": revision, "body": body} for revision, body in enumerate(bodies)
    ]
    data_dir = awkward_tables.write(tmp_path, {"column_docs": revisions[::-1]})
    output_dir = tmp_path / "out"
    result = collect_sorted_rows(
        JOBS["column_dictionary_update"](spark, data_dir, str(output_dir))
    )
    json_bytes = (output_dir / "columns.json").read_bytes()
    retained_descriptions = {"MOQ": "", "lpo": None, "moq": "°C\n★"}
    assert set(result) == {
        (name, text, "kept", text) for name, text in retained_descriptions.items()
    } | {
        (name, None, "replaced" if name == "rop" else "added", text)
        for name, text in POLICY_DESCRIPTIONS.items()
    }
    assert (
        json.loads(json_bytes) == retained_descriptions | POLICY_DESCRIPTIONS
        and "★".encode() in json_bytes
    )
    assert collect_sorted_rows(
        read_stored_table(spark, output_dir, "unreadable_revisions")
    ) == [(2,), (3,)]
    assert (
        collect_sorted_rows(
            JOBS["column_dictionary_update"](spark, data_dir, str(output_dir))
        )
        == result
    )
    assert (output_dir / "columns.json").read_bytes() == json_bytes


def test_param_log_matches_stdlib_json_parsing(spark, medium_dir, tmp_path):
    expected, malformed_run_ids = set(), set()
    for run in read_pandas(medium_dir, "run_configs").itertuples():
        try:
            sections = json.loads(run.params).items()
        except (AttributeError, TypeError, ValueError):
            malformed_run_ids.add(run.run_id)
            continue
        for section, params in sections:
            if section == "Modelos":
                params = {
                    f"model_{name}_{key}": value
                    for name in params
                    for key, value in params[name].items()
                }
            for key, value in params.items() if isinstance(params, dict) else ():
                serialized = (
                    value
                    if isinstance(value, str | None)
                    else json.dumps(value, separators=(",", ":"))
                )
                expected.add(
                    (run.run_id, section, key, serialized, run.experiment_name)
                )
    for _ in range(2):
        logged_rows = collect_sorted_rows(
            JOBS["run_param_log"](spark, medium_dir, str(tmp_path))
        )
        assert len(logged_rows) == len(expected) and set(logged_rows) == expected
    assert (
        {
            row.run_id
            for row in RunStore(spark, str(tmp_path)).unreadable_runs().collect()
        }
        == malformed_run_ids
        != set()
    )


def test_relogging_params_overwrites_only_that_run(spark, tmp_path):
    store = RunStore(spark, str(tmp_path))
    schema = "run_id string, experiment_name string, params string"
    store.log_settings(
        spark.createDataFrame(
            [(f"r{n}", "e", '{"S": {"a": 1, "b": 2}}') for n in range(40)], schema
        )
    )
    store.log_settings(spark.createDataFrame([("r7", "e", '{"S": {"a": 3}}')], schema))
    assert collect_sorted_rows(store.parameters("r7")) == [("r7", "S", "a", "3", "e")]
    assert store.parameters().count() == 79


def test_relogging_metrics_overwrites_only_that_run(
    spark, awkward_dir, empty_dir, tmp_path
):
    for run_id in ("007", "other"):
        JOBS["run_metric_log"](spark, awkward_dir, str(tmp_path), run_id)
    assert collect_sorted_rows(
        JOBS["run_metric_log"](spark, empty_dir, str(tmp_path), "007")
    ) == [
        ("Best_Model_Selected", "tag", None, "FAIL_NO_VALID_MODEL"),
        ("Final_Best_RMSE_Mean_Agg", "metric", 99999.0, None),
    ]
    assert collect_sorted_rows(
        RunStore(spark, str(tmp_path)).metrics().groupBy("run_id").count()
    ) == [("007", 2), ("other", 38)]


def test_registry_increments_model_versions(spark, tmp_path):
    store = RunStore(spark, str(tmp_path))
    for version in range(1, 7):
        store.save(f"run{version}", Autoregression([1], 0.0, [float(version)]))
        assert store.register("demand", f"run{version}") == version
    assert store.load(store.registered_run("demand"), Autoregression).weights == [6.0]
    assert store.registered_run("demand", 2) == "run2"
    with pytest.raises(ArtifactError):
        store.register("demand", "unsaved")
    with pytest.raises(FileExistsError):
        store.save("run1", Autoregression([1], 0.0, [0.0]))
    with pytest.raises(ValueError, match="cannot name"):
        store.is_saved("../elsewhere")


def test_merge_is_idempotent_and_atomic(spark, tmp_path):
    table = MergedTable(spark, str(tmp_path), "id bigint", col("id") % 3)
    assert table.merge(spark.range(3), DataFrame.union, "first")

    def merge_with_failure(existing_df, updates_df):
        return existing_df.union(updates_df).selectExpr(
            "if(id = 4, raise_error('stopped'), id) AS id"
        )

    with pytest.raises(Exception, match="stopped"):
        table.merge(spark.range(3, 5), merge_with_failure, "second")
    assert collect_sorted_rows(table.read()) == [(0,), (1,), (2,)]
    assert [
        table.merge(spark.range(3, 5), DataFrame.union, "second") for _ in range(2)
    ] == [True, False]
    assert collect_sorted_rows(table.read()) == [(i,) for i in range(5)] and set(
        table.applied()
    ) == {"first", "second"}
    assert sorted(
        Path(partition_dir).name for partition_dir in table.superseded_folders()
    ) == ["part=0", "part=1"]


def test_merge_retries_after_write_conflict(spark, tmp_path):
    table = MergedTable(spark, str(tmp_path), "id bigint")

    def merge_with_concurrent_write(existing_df, updates_df):
        table.merge(spark.range(1), DataFrame.union, "quicker")
        return existing_df.union(updates_df)

    assert table.merge(spark.range(5, 6), merge_with_concurrent_write, "slower")
    assert collect_sorted_rows(table.read()) == [(0,), (5,)]


def test_csv_report_round_trip(spark, tmp_path):
    strings = [
        "",
        " a ",
        "#b",
        'c,"d"',
        "e\nf",
        "g\r\nh",
        "i\r",
        "\\",
        '\\"',
        "null",
        "\t",
        "é🥕",
        "\ufeffj",
        '""',
    ]
    report_df = spark.createDataFrame(
        [(text, 0.1 * n or None) for n, text in enumerate(strings)],
        "name string, x double",
    )
    write_report(report_df, str(tmp_path / "report"))
    assert collect_sorted_rows(
        read_report(spark, str(tmp_path / "report"), report_df.schema)
    ) == collect_sorted_rows(report_df)


def test_cli_forwards_options_and_writes_result(spark, awkward_dir, tmp_path):
    options = [
        "--daily-limit",
        "2",
        "--out-of-season-share",
        "1",
        "--output-dir",
        str(tmp_path),
    ]
    cli.main(
        ["delivery_plan", awkward_dir, *options, "--result", str(tmp_path / "result")]
    )
    plan_df = read_stored_table(spark, tmp_path, "result")
    daily_stats_df = read_stored_table(spark, tmp_path, "daily_stats")
    assert daily_stats_df.agg(
        F.max("out_of_season_delivered"), F.sum("products_delivered")
    ).first() == (2, plan_df.count())


def test_cli_parses_dates_and_lists():
    parser = cli.build_parser()
    args = parser.parse_args(
        ["rolling_origin_backtest", "data", "--cutoffs", "2025-01-01", "2025-02-01"]
    )
    assert args.cutoffs == [date(2025, 1, 1), date(2025, 2, 1)]
    assert all(name in parser.format_help() for name in JOBS)
