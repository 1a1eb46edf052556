"""End-to-end feature encoders: one-hot for low-cardinality strings, ordinal for high-cardinality strings."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.ml.feature import OneHotEncoder, VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, concat, concat_ws, count_if, lit

from shelfcast.encoders.base import Encoder, FittedEncoder, Setting, present
from shelfcast.encoders.imputation import STRATEGIES, ImputerModel, Imputer
from shelfcast.encoders.power import PowerScaler, PowerScalerModel
from shelfcast.encoders.vocabulary import OrdinalEncoder, Vocabulary, starts
from shelfcast.operators.columns import (
    drop_null_rows,
    fill_nulls,
    collection_literal,
    create_literal_dataframe,
    stack_rows,
)
from shelfcast.operators.panel import MISSING_TEXT
from shelfcast.session import run_concurrently


@dataclass(eq=False)
class ModelInputEncoderModel(FittedEncoder):
    """Encodes categorical columns as `<column>_slot`, booleans as 0 or 1, and numeric columns as `<column>_z`.

    A slot is the active index in the column's one-hot vector. It is null for unseen values, which encode as all
    zeros. Other columns pass through unchanged.
    """

    vocabulary: Vocabulary
    usual_flags: dict[str, bool]
    imputation: ImputerModel
    scaling: PowerScalerModel

    def feature_names(self) -> DataFrame:
        """Return (`feature_index`, `feature_name`) for all features, indexed as one-hot, then boolean, then numeric."""
        sizes = self.vocabulary.sizes
        codes_df = self.vocabulary.codes
        offset = collection_literal(starts(sizes, list(sizes)), "map<string, bigint>")[
            col("column_name")
        ]
        one_hot_df = codes_df.select(
            offset + col("code"), concat_ws("_", "column_name", "value")
        )
        scalar_features = enumerate(self._plain_features(), sum(sizes.values()))
        return create_literal_dataframe(
            codes_df.sparkSession,
            scalar_features,
            "feature_index bigint, feature_name string",
        ).union(one_hot_df)

    def with_vector(self, df: DataFrame, name: str = "features") -> DataFrame:
        """Encode the features and replace them with a single MLlib vector, indexed as in `feature_names`."""
        encoded_df = self.transform(df)
        sizes = {column: size for column, size in self.vocabulary.sizes.items() if size}
        for column, size in sizes.items():
            # Unseen values get an extra index, which OneHotEncoder drops. Setting `num_vals` avoids a scan in `fit`.
            metadata = {"ml_attr": {"type": "nominal", "num_vals": size + 1}}
            indexed_df = encoded_df.fillna(size, [f"{column}_slot"]).withMetadata(
                f"{column}_slot", metadata
            )
            encoded_df = (
                OneHotEncoder(inputCol=f"{column}_slot", outputCol=column)
                .fit(indexed_df)
                .transform(indexed_df)
            )
        feature_cols = [*sizes, *self._plain_features()]
        assembled_df = VectorAssembler(
            inputCols=feature_cols, outputCol=name
        ).transform(encoded_df)
        return assembled_df.drop(
            *feature_cols, *[f"{column}_slot" for column in self.vocabulary.sizes]
        )

    def sparse(self, df: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Return one (`feature_index`, `feature_name`) row per active one-hot feature of each input row."""
        offsets = starts(self.vocabulary.sizes, list(self.vocabulary.sizes))
        features = stack_rows(
            {
                "feature_index": col(f"{column}_slot") + offsets[column],
                "feature_name": concat(lit(f"{column}_"), col(column)),
            }
            for column in present(df, list(offsets))
        )
        return drop_null_rows(
            self._with_slots(df).select(*keys, features), "feature_index"
        )

    def _transform(self, dataset: DataFrame) -> DataFrame:
        flags = {
            name: coalesce(name, lit(self.usual_flags[name])).cast("int")
            for name in present(dataset, list(self.usual_flags))
        }
        indexed_df = (
            self._with_slots(dataset).drop(*self.vocabulary.sizes).withColumns(flags)
        )
        return self.scaling.transform(self.imputation.transform(indexed_df))

    def _with_slots(self, df: DataFrame) -> DataFrame:
        for column in present(df, list(self.vocabulary.sizes)):
            filled_df = fill_nulls(df, {column: self.vocabulary.commonest[column]})
            slot_col = f"{column}_slot"
            df = self.vocabulary.with_code(filled_df, column, slot_col).withColumn(
                slot_col, col(slot_col).cast("int")
            )
        return df

    def _plain_features(self) -> list[str]:
        return [*self.usual_flags, *[f"{name}_z" for name in self.scaling.fits]]


class ModelInputEncoder(Encoder):
    """Fits a `ModelInputEncoderModel`. Imputes categories and booleans with the training mode, and numbers with 0."""

    categories = Setting("The text columns to encode one-hot", ())
    flags = Setting("The boolean columns", ())
    numbers = Setting("The numeric columns to scale", ())

    def _fit(self, dataset: DataFrame) -> ModelInputEncoderModel:
        settings = self.settings
        imputer_model = Imputer(settings.numbers).fit(dataset)
        vocabulary, flag_modes, scaler_model = run_concurrently(
            dataset.sparkSession,
            [
                partial(OrdinalEncoder(settings.categories).fit, dataset),
                partial(_compute_flag_modes, dataset, present(dataset, settings.flags)),
                partial(
                    PowerScaler(settings.numbers).fit, imputer_model.transform(dataset)
                ),
            ],
        )
        return ModelInputEncoderModel(
            vocabulary, flag_modes, imputer_model, scaler_model
        )


@dataclass(eq=False)
class OrdinalPowerEncoderModel(FittedEncoder):
    """Encodes string columns as `<column>_code` and numeric columns as `<column>_z`. Other columns pass through."""

    vocabulary: Vocabulary
    imputation: ImputerModel
    scaling: PowerScalerModel

    def feature_names(self) -> list[str]:
        """Return the encoded column names in a fixed order: ordinal codes, then numeric columns."""
        numeric_cols = [
            f"{name}_z" if name in self.scaling.fits else name
            for name in self.imputation.fills
        ]
        return [*[f"{name}_code" for name in self.vocabulary.sizes], *numeric_cols]

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return self.scaling.transform(
            self.imputation.transform(self.vocabulary.transform(dataset))
        )


class OrdinalPowerEncoder(Encoder):
    """Fits an `OrdinalPowerEncoderModel`. Null strings are encoded as the regular category 'missing'.

    Numeric columns are imputed according to `strategy`. If `scale` is false, they are only imputed and keep their
    names.
    """

    texts = Setting("The text columns to encode by ordinal codes", ())
    numbers = Setting("The numeric columns", ())
    strategy = Setting("How a numeric column's fill is chosen", "constant", STRATEGIES)
    constant = Setting("The fill under the strategy 'constant'", 0.0)
    scale = Setting("Whether the numbers are power-scaled", True)

    def _fit(self, dataset: DataFrame) -> OrdinalPowerEncoderModel:
        settings = self.settings
        imputer_model = Imputer(
            settings.numbers, settings.strategy, settings.constant
        ).fit(dataset)
        vocabulary, scaler_model = run_concurrently(
            dataset.sparkSession,
            [
                partial(OrdinalEncoder(settings.texts, MISSING_TEXT).fit, dataset),
                partial(
                    PowerScaler(settings.numbers if settings.scale else ()).fit,
                    imputer_model.transform(dataset),
                ),
            ],
        )
        return OrdinalPowerEncoderModel(vocabulary, imputer_model, scaler_model)


def _compute_flag_modes(training: DataFrame, flags: Sequence[str]) -> dict[str, bool]:
    mode_exprs = [(count_if(name) > count_if(~col(name))).alias(name) for name in flags]
    return training.agg(*mode_exprs).first().asDict() if flags else {}
