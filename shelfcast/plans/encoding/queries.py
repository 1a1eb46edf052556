"""Encoding jobs that fit only on rows before the training cutoff and then transform all rows."""

import json
import logging
from collections.abc import Mapping, Sequence
from datetime import date, timedelta
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from shelfcast.encoders.chains import Chain, FittedChain, Recipe
from shelfcast.encoders.imputation import ImputerModel, compute_fill_values
from shelfcast.encoders.model_input import ModelInputEncoder, OrdinalPowerEncoder
from shelfcast.encoders.power import count_values, describe_powers, fit_powers
from shelfcast.encoders.tuning import ChainGridSearch, ParamGrid, rank_candidates
from shelfcast.forecasting.run_store import RunStore, new_run_id
from shelfcast.operators.columns import (
    NUMERIC_TYPES,
    SERIES_KEY,
    get_columns_by_type,
    alias_columns,
)
from shelfcast.operators.panel import MISSING_TEXT, split_at_cutoff
from shelfcast.session import run_concurrently
from shelfcast.settings import TRAINING_CUTOFF, WEEK_HORIZON_DAYS
from shelfcast.sources import files
from shelfcast.sources.tables import (
    DEMAND_PANEL,
    INVENTORY_LOG,
    LOAD_METADATA_COLUMNS,
    PRODUCT_DAY_KEY,
)
from shelfcast.sources.workspace import make_scratch_folder, materialize_as_parquet

logger = logging.getLogger(__name__)

CATEGORY_COLUMNS = ("category", "sub_category")
PRIOR_WEIGHTS = (0.0, 1.0, 3.0, 10.0, 30.0, 100.0, 300.0, 1000.0)

_DROP_NULLS_STEP = {"step": "complete", "columns": PRODUCT_DAY_KEY}
_FILL_STEP = {"step": "fill", "columns": ["stock_quantity"]}
_MERGE_STEP = {
    "step": "merge",
    "series": "product_id",
    "day": "received_date",
    "sums": ["sales_volume"],
    "latest": ["stock_quantity", "supplier_id"],
    "order": ["entry_id"],
}
_ENCODE_STEP = {"step": "code", "columns": ["supplier_id"], "missing": MISSING_TEXT}
_DIFFERENCE_STEP = {
    "step": "difference",
    "columns": ["stock_quantity"],
    "order": "received_date",
    "keys": ["product_id"],
}
_CLEANUP_STEPS = [
    {"step": "drop", "columns": ["entries"]},
    {"step": "rename", "names": {"supplier_id_code": "supplier_code"}},
]
STEP_CHAINS = {
    "merge_first": [
        _DROP_NULLS_STEP,
        _MERGE_STEP,
        _FILL_STEP | {"strategy": "mean"},
        _DIFFERENCE_STEP,
        _ENCODE_STEP,
        *_CLEANUP_STEPS,
    ],
    "fill_first": [
        _DROP_NULLS_STEP,
        _FILL_STEP | {"strategy": "median"},
        _MERGE_STEP,
        _ENCODE_STEP,
        _DIFFERENCE_STEP,
        *_CLEANUP_STEPS,
    ],
}

_SALES_LAG_COLUMNS = ["y_lag1", "y_lag2", "y_lag7", "y_lag14"]
DEMAND_CHAIN = [
    {"step": "earlier", "column": "y", "lags": [1, 2, 7, 14]},
    {"step": "target_encode", "columns": ["sub_category"]},
    {"step": "fill", "columns": _SALES_LAG_COLUMNS},
    {"step": "ridge", "columns": [*_SALES_LAG_COLUMNS, "sub_category_encoded"]},
]
DEMAND_PARAM_GRID = {
    "fill.strategy": ["constant", "median"],
    "ridge.penalty": [0, 100, 10_000],
}


def model_input_encoding(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cutoff: date = TRAINING_CUTOFF,
) -> DataFrame:
    """Encode the panel as model input: one-hot indices, 0/1 flags and power-transformed numeric columns.

    The fitted encoder is published as the latest version of 'model_input' in the run store at `output_dir`.
    """
    flag_cols = ["in_season", "is_holiday"]
    numeric_cols = ["stock_quantity", "shelf_life_days"]
    panel_df = DEMAND_PANEL.read(spark, data_dir)
    train_df, _ = split_at_cutoff(panel_df, "ds", cutoff)
    store = RunStore(spark, output_dir or make_scratch_folder(spark, "encoders"))
    fitted_encoder = store.publish(
        "model_input",
        ModelInputEncoder(CATEGORY_COLUMNS, flag_cols, numeric_cols).fit(train_df),
    )
    onehot_index_cols = [f"{name}_slot" for name in CATEGORY_COLUMNS]
    scaled_cols = [f"{name}_z" for name in numeric_cols]
    input_df = panel_df.select(
        *SERIES_KEY, *CATEGORY_COLUMNS, *flag_cols, *numeric_cols
    )
    return fitted_encoder.transform(input_df).select(
        *SERIES_KEY, *onehot_index_cols, *flag_cols, *scaled_cols
    )


def ordinal_power_encoding(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cutoff: date = TRAINING_CUTOFF,
    texts: Sequence[str] = ("product", "supplier", "category"),
    numbers: Sequence[str] = ("sales_volume", "stock_quantity"),
) -> DataFrame:
    """Ordinal-encode the log's high-cardinality string columns and power-transform its numeric columns.

    The fitted encoder is published as the latest version of 'ordinal_power' in the run store at `output_dir`.
    """
    log_df = INVENTORY_LOG.read(spark, data_dir)
    train_df, _ = split_at_cutoff(log_df, "received_date", cutoff)
    store = RunStore(spark, output_dir or make_scratch_folder(spark, "encoders"))
    fitted_encoder = store.publish(
        "ordinal_power", OrdinalPowerEncoder(texts, numbers).fit(train_df)
    )
    return fitted_encoder.transform(log_df.select("entry_id", *texts, *numbers))


def impute_numeric(
    spark: SparkSession,
    data_dir: str,
    cutoff: date = TRAINING_CUTOFF,
    columns: Sequence[str] = ("stock_quantity", "delivery_lag"),
) -> DataFrame:
    """Impute missing numeric values, with one output column per strategy: constant, mean, median and most frequent."""
    log_df = INVENTORY_LOG.read(spark, data_dir)
    train_df, _ = split_at_cutoff(log_df, "received_date", cutoff)
    output_cols, fill_values = {}, {}
    for column, values_by_strategy in compute_fill_values(train_df, columns).items():
        for strategy, fill_value in values_by_strategy.items():
            output_cols[f"{column}_{strategy}"], fill_values[f"{column}_{strategy}"] = (
                col(column),
                fill_value,
            )
    return ImputerModel(fill_values).transform(
        log_df.select("entry_id", *alias_columns(output_cols))
    )


def onehot_encode(
    spark: SparkSession,
    data_dir: str,
    cutoff: date = TRAINING_CUTOFF,
    columns: Sequence[str] = CATEGORY_COLUMNS,
) -> DataFrame:
    """One-hot encode categorical columns in sparse format, with one row per entry and active feature name."""
    log_df = INVENTORY_LOG.read(spark, data_dir)
    train_df, _ = split_at_cutoff(log_df, "received_date", cutoff)
    return (
        ModelInputEncoder(columns)
        .fit(train_df)
        .sparse(log_df.select("entry_id", *columns), ["entry_id"])
    )


def yeo_johnson_fit(
    spark: SparkSession, data_dir: str, cutoff: date = TRAINING_CUTOFF
) -> DataFrame:
    """Fit a Yeo-Johnson transform to each numeric column by maximum likelihood, treating nulls as 0."""
    train_df, _ = split_at_cutoff(
        INVENTORY_LOG.read(spark, data_dir), "received_date", cutoff
    )
    numeric_cols = get_columns_by_type(
        train_df, NUMERIC_TYPES, without=LOAD_METADATA_COLUMNS
    )
    value_counts = count_values(train_df.fillna(0, numeric_cols), numeric_cols)
    return describe_powers(value_counts, fit_powers(value_counts, numeric_cols))


def saved_step_chains(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cutoff: date = TRAINING_CUTOFF,
    chains: Mapping[str, Recipe] = STEP_CHAINS,
) -> DataFrame:
    """Fit each preprocessing chain, save it as a single artifact, reload it and apply it to the full log.

    `chains` maps each name to an `encoders.chains.Recipe`. Each chain is saved under `<name>/<run id>` in `output_dir`.
    Results are unioned by name, so a column is null for the chains that do not produce it.
    """
    log_df = INVENTORY_LOG.read(spark, data_dir)
    base_dir = output_dir or make_scratch_folder(spark, "chains")
    train_df, _ = split_at_cutoff(log_df, "received_date", cutoff)

    def fit_save_and_transform(name: str, chain: Chain) -> DataFrame:
        chain_path = files.join(base_dir, name, new_run_id())
        chain.fit(train_df).save(chain_path)
        logger.info("Saved the chain %s in %s", name, chain_path)
        return (
            FittedChain.load(chain_path)
            .transform(log_df)
            .select(lit(name).alias("chain"), "*")
        )

    result_dfs = run_concurrently(
        spark,
        [
            partial(fit_save_and_transform, name, Chain.of(recipe))
            for name, recipe in chains.items()
        ],
    )
    return reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), result_dfs
    )


def chain_settings_search(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cutoff: date = TRAINING_CUTOFF,
    chains: Mapping[str, Recipe] | None = None,
    grid: ParamGrid = DEMAND_PARAM_GRID,
    folds: int = 2,
    validation_days: int = WEEK_HORIZON_DAYS,
) -> DataFrame:
    """Grid-search chains that end in a model using time-series cross-validation, and save the best fit of each.

    Every parameter combination in `grid` is evaluated on the last `folds` periods before the cutoff. The best is
    refitted on all rows before the cutoff and saved under `<name>/<run id>` in `output_dir`.
    """
    train_df, _ = split_at_cutoff(DEMAND_PANEL.read(spark, data_dir), "ds", cutoff)
    fold_cutoffs = [
        cutoff - timedelta(days=validation_days * fold) for fold in range(1, folds + 1)
    ]
    base_dir = output_dir or make_scratch_folder(spark, "chains")
    report_dfs = []
    for name, recipe in (chains or {"demand": DEMAND_CHAIN}).items():
        search = ChainGridSearch(recipe, grid, fold_cutoffs, validation_days)
        ranked_df = materialize_as_parquet(rank_candidates(search.scores(train_df)))
        if best := ranked_df.filter("is_best").first():
            chain_path = files.join(base_dir, name, new_run_id())
            search.chain(json.loads(best.settings)).fit(train_df).save(chain_path)
            logger.info(
                "Saved the chain %s with %s in %s", name, best.settings, chain_path
            )
        report_dfs.append(ranked_df.select(lit(name).alias("chain"), "*"))
    return reduce(DataFrame.union, report_dfs)
