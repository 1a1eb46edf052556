"""Small synthetic input tables that cover edge cases: ties, nulls, duplicates and malformed strings."""

import random
from datetime import date, datetime, time, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from shelfcast.functions.weather import WEATHER_DEMAND_RANGES
from shelfcast.settings import TRAINING_CUTOFF
from shelfcast.sources import tables

NAN = float("nan")
MODELS = tables.DELIVERED_MODELS
BOUND_COLUMNS = [f"{model}_{side}_90" for model in MODELS for side in ("lo", "hi")]

TABLE_SCHEMAS = {
    table.name: dict(table.columns)
    for table in vars(tables).values()
    if isinstance(table, tables.Table)
}
TABLE_SCHEMAS["model_forecasts"] |= dict.fromkeys(BOUND_COLUMNS, "double")

ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "string": pa.string(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
    "array<string>": pa.list_(pa.string()),
}

PRODUCTS = [
    "busy",
    "Busy",
    " busy",
    "",
    'a,"b"\nc',
    "é",
    "idle",
    "blank",
    "newcomer",
    "single",
    "refund",
]
TEXTS = ["Dairy", "dairy", "", " ", "missing", "Ä b\tc", "￮", "🥕 x　y"]
DISTANCES = [
    "40",
    " 40 ",
    "+7",
    "-3",
    "007",
    "12.5",
    "40 km",
    "",
    "2147483647",
    "2147483648",
    "٤٠",
    "5\n",
    "\t5",
]
SEASON_STRINGS = [
    "['May', 'June']",
    '("April",)',
    "May, March",
    "may",
    "May;June",
    "",
    "[]",
    " , ",
    "all year",
    "[' May ']",
    None,
]
SEASON_LISTS = [
    None,
    [],
    [None],
    ["May"],
    ["May", None, "May"],
    ["may"],
    ["April", "December"],
]


def build(seed=11):
    """Generate rows for every table, keyed by table name."""
    rng = random.Random(seed)
    return {
        "inventory_log": _log(rng),
        "demand_panel": _make_panel_rows(rng),
        "product_offers": _make_offer_rows(rng),
        "product_seasons": [
            {"product_id": rng.choice([*PRODUCTS, None]), "seasonality": seasonality}
            for seasonality in SEASON_STRINGS * 2
        ],
        "model_forecasts": _forecasts(rng),
        "backtest_forecasts": _make_backtest_rows(rng),
        "run_configs": [
            {
                "run_id": "r1",
                "started_at": datetime(2025, 1, 1),
                "params": '{"Fit": {"lags": [1, 7]}}',
            }
        ],
        "weather_days": _make_weather_rows(rng),
        "delivery_capacity": [
            {
                "ds": _day_from_cutoff(offset),
                "max_products": rng.choice([None, -1, 0, 1, 2, 3, 4, 7, 10, 60]),
            }
            for offset in range(-45, 25)
        ],
        "column_docs": [{"revision": 1, "body": '{"rop": "Old text", "moq": null}'}],
    }


def write(folder, rows_by_table):
    """Write each table's rows to a Parquet file in `folder`, and return the folder path."""
    for table_name, rows in rows_by_table.items():
        schema = pa.schema(
            {
                column: ARROW_TYPES[dtype]
                for column, dtype in TABLE_SCHEMAS[table_name].items()
            }
        )
        pq.write_table(
            pa.Table.from_pylist(rows, schema), Path(folder) / f"{table_name}.parquet"
        )
    return str(folder)


def _day_from_cutoff(offset):
    return TRAINING_CUTOFF + timedelta(days=offset)


def _random_row(rng, table_name):
    """Generate a row of low-cardinality values, each null with probability 1/6."""
    values_by_type = {
        "int": [-1, 0, 2, 2, 5, 30],
        "double": [-2.0, 0.0, 0.0, 1.5, 2.0, 4.25, 5.0, 90.0],
        "boolean": [True, False],
        "string": TEXTS,
        "date": [date(2024, 2, 29), date(2024, 12, 30)],
    }
    return {
        column: None if rng.random() < 1 / 6 else rng.choice(values_by_type[dtype])
        for column, dtype in TABLE_SCHEMAS[table_name].items()
        if dtype in values_by_type
    }


def _log(rng):
    days = [
        _day_from_cutoff(offset)
        for offset in [*range(-200, -165, 3), -131, *range(-30, -4), *range(0, 12)]
    ]
    product_overrides = {
        "idle": {"sales_volume": 0.0, "delivery_lag": 3},
        "blank": dict.fromkeys(
            ["stock_quantity", "delivery_lag", "category", "lpo", "in_season"]
        ),
        "newcomer": {"received_date": _day_from_cutoff(12), "category": "New"},
        "refund": {"delivery_lag": -4},
    }
    rows = [
        _random_row(rng, "inventory_log")
        | {"product_id": "single", "received_date": _day_from_cutoff(-22)}
    ]
    for _ in range(500):
        product = rng.choice(
            ["busy"] * 5 + [name for name in PRODUCTS if name != "single"] + [None]
        )
        distance = rng.choice([*DISTANCES, None])
        common_fields = {
            "product_id": product,
            "received_date": rng.choice([*days, None]),
            "distance_km": distance,
        }
        rows.append(
            _random_row(rng, "inventory_log")
            | common_fields
            | product_overrides.get(product, {})
        )
    rows += rng.sample(rows, 30)

    def generate_loaded_at(row):
        delay = timedelta(
            days=rng.choice([0, 0, 0, 0, 1, 40]), hours=rng.choice([0, 12, 23])
        )
        return (
            datetime.combine(row["received_date"] or _day_from_cutoff(0), time())
            + delay
        )

    rows = sorted(
        (row | {"loaded_at": generate_loaded_at(row)} for row in rows),
        key=lambda row: row["loaded_at"],
    )
    rows = [
        row | {"entry_id": (index - 20) ** 7 // 100 + index}
        for index, row in enumerate(rows)
    ]
    return rng.sample(rows, len(rows))


def _make_panel_rows(rng):
    offset_ranges = {
        "newcomer": (2, 20),
        "single": (-3, -2),
        "é": (-13, 0),
        "": (-14, 0),
        "refund": (-90, -40),
    }
    blank_overrides = {
        "y": 0.1,
        "stock_quantity": None,
        "category": None,
        "shelf_life_days": None,
    }
    product_overrides = {"idle": {"y": 0.0}, "blank": blank_overrides}
    return [
        _random_row(rng, "demand_panel")
        | {"unique_id": product, "ds": _day_from_cutoff(offset)}
        | product_overrides.get(product, {})
        for product in PRODUCTS
        for offset in range(*offset_ranges.get(product, (-75, 20)))
        if product in (*offset_ranges, "blank") or rng.random() > 0.1
    ]


def _make_predictions(rng, product, columns):
    values = {
        column: rng.choice([None, NAN, -1.0, 0.0, 1.5, 2.0, 4.25, 6.0, 6.0, 50.0])
        for column in columns
    }
    return values | {
        "idle": {"ridge": values["linear"]},
        "blank": dict.fromkeys(MODELS, NAN),
    }.get(product, {})


def _forecasts(rng):
    rows = [
        {"unique_id": product, "ds": _day_from_cutoff(offset)}
        | _make_predictions(rng, product, [*MODELS, *BOUND_COLUMNS])
        for product in [*PRODUCTS, "unsold"]
        for offset in range(rng.choice([-3, 0, 0, 2]), 23)
    ]
    return rows + rng.sample(rows, 25)


def _make_backtest_rows(rng):
    return [
        {
            "unique_id": product,
            "ds": _day_from_cutoff(cutoff + step),
            "cutoff": _day_from_cutoff(cutoff),
        }
        | _make_predictions(rng, product, ["y", *MODELS])
        for product in PRODUCTS[:-2]
        for cutoff in (-9, -6)
        for step in range(1, 6)
    ]


def _make_offer_rows(rng):
    rows = [
        _random_row(rng, "product_offers")
        | {
            "offer_id": offer_id,
            "product_id": rng.choice(PRODUCTS),
            "seasonality": rng.choice(SEASON_LISTS),
        }
        | {
            "distance_km": rng.choice(
                [None, -250, 0, 50, 150, 250, 251, 350, 1950, 5000]
            )
        }
        for offer_id in range(30)
    ]
    return rows + rng.sample(rows, 5)


def _make_weather_rows(rng):
    labels_by_column = {
        column: [*demand_ranges, "hot", None]
        for column, demand_ranges in WEATHER_DEMAND_RANGES.items()
    }
    labels_by_column["day_classification"] = [
        "Weekday",
        "Saturday",
        "Sunday",
        "sunday",
        "Holiday",
        None,
    ]
    return [
        _random_row(rng, "weather_days")
        | {"ds": _day_from_cutoff(offset)}
        | {column: rng.choice(labels) for column, labels in labels_by_column.items()}
        for offset in range(-50, 30)
    ]
