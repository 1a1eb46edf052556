"""ML pipelines built from declarative recipes, with stages that can be inspected and configured by name."""

from collections import Counter
from collections.abc import Mapping, Sequence
from typing import Any, NoReturn, Self

from pyspark.ml import Pipeline, PipelineModel, Transformer
from pyspark.ml.pipeline import PipelineModelReader, PipelineModelWriter
from pyspark.ml.util import MLReader, MLWriter
from pyspark.sql import DataFrame

from shelfcast.encoders import steps
from shelfcast.encoders.base import Configurable
from shelfcast.encoders.imputation import Imputer
from shelfcast.encoders.model_input import ModelInputEncoder, OrdinalPowerEncoder
from shelfcast.encoders.power import PowerScaler
from shelfcast.encoders.regression import RidgeRegressor
from shelfcast.encoders.target import OrderedTargetEncoder
from shelfcast.encoders.vocabulary import OrdinalEncoder
from shelfcast.errors import ArtifactError, NotFittedError
from shelfcast.sources import files

STAGE_REGISTRY: dict[str, type[Configurable]] = {
    "complete": steps.DropIncompleteRows,
    "drop": steps.DropColumns,
    "rename": steps.RenameColumns,
    "merge": steps.MergePeriods,
    "aggregate": steps.Aggregate,
    "regularize": steps.Regularize,
    "forecast_panel": steps.BuildForecastPanel,
    "fill_both_ways": steps.ForwardBackwardFill,
    "difference": steps.Difference,
    "lags": steps.Lags,
    "earlier": steps.LagFeatures,
    "rolling": steps.RollingStats,
    "slot_lags": steps.SlotLags,
    "date_parts": steps.DateParts,
    "holiday": steps.HolidayFlag,
    "tokenize": steps.Tokenize,
    "model_ready": steps.PrepareModelInput,
    "fill": Imputer,
    "code": OrdinalEncoder,
    "power": PowerScaler,
    "target_encode": OrderedTargetEncoder,
    "model_input": ModelInputEncoder,
    "ordinal_power": OrdinalPowerEncoder,
    "ridge": RidgeRegressor,
}

# Each entry holds the stage type under the 'step' key, plus that stage's settings.
Recipe = Sequence[Mapping[str, Any]]

RECIPE_FILE = "recipe.json"


class Chain(Pipeline):
    """A pipeline whose stages are named by type, such as 'fill'. Repeated types become 'fill_2', 'fill_3' and so on."""

    @classmethod
    def of(cls, recipe: Recipe) -> Self:
        """Build a chain from a recipe, such as `[{"step": "fill", "columns": ["stock"], "strategy": "mean"}]`."""
        if unknown_types := [
            step.get("step")
            for step in recipe
            if step.get("step") not in STAGE_REGISTRY
        ]:
            raise ValueError(
                f"Unknown steps {unknown_types}; choose from {list(STAGE_REGISTRY)}"
            )
        return cls(
            stages=[
                STAGE_REGISTRY[settings.pop("step")](**settings)
                for settings in map(dict, recipe)
            ]
        )

    @classmethod
    def load(cls, path: str) -> Self:
        """Load a chain that was saved before fitting."""
        return cls(stages=Pipeline.load(path).getStages())

    def recipe(self) -> Recipe:
        """Return the chain's recipe, including default settings."""
        return [
            {"step": _get_stage_type(stage), **vars(stage.settings)}
            for stage in self.getStages()
        ]

    def step(self, name: str) -> Configurable:
        """Look up a stage by name. Read its `settings`, or call its `setParams` to modify the chain in place."""
        type_counts, stages_by_name = Counter(), {}
        for stage in self.getStages():
            type_counts[stage_type := _get_stage_type(stage)] += 1
            stages_by_name[
                (
                    stage_type
                    if type_counts[stage_type] == 1
                    else f"{stage_type}_{type_counts[stage_type]}"
                )
            ] = stage
        if name not in stages_by_name:
            raise ValueError(
                f"The chain has no step {name!r}; choose from {list(stages_by_name)}"
            )
        return stages_by_name[name]

    def transform(self, dataset: DataFrame) -> NoReturn:
        """Raise `NotFittedError`, since only a fitted chain can transform data."""
        raise NotFittedError("Fit the chain or load a fitted one before applying it")

    def _fit(self, dataset: DataFrame) -> "FittedChain":
        return FittedChain(self.recipe(), super()._fit(dataset).stages)


class FittedChain(PipelineModel):
    """The pipeline model produced by fitting a `Chain`. It is saved and loaded together with its `recipe`."""

    def __init__(self, recipe: Recipe, stages: list[Transformer]):
        super().__init__(stages)
        self.recipe = recipe

    def copy(self, extra: dict | None = None) -> "FittedChain":
        """Return a copy that retains the recipe, so it can still be saved."""
        return FittedChain(self.recipe, super().copy(extra).stages)

    def write(self) -> MLWriter:
        return _ChainWriter(self)

    @classmethod
    def read(cls) -> MLReader:
        return _ChainReader(cls)


class _ChainWriter(PipelineModelWriter):
    def saveImpl(self, path: str) -> None:
        """Save the stages, then write the recipe last so that it acts as a commit marker."""
        super().saveImpl(path)
        files.publish_json(
            self.sparkSession, files.join(path, RECIPE_FILE), self.instance.recipe
        )


class _ChainReader(PipelineModelReader):
    def load(self, path: str) -> FittedChain:
        recipe_path = files.join(path, RECIPE_FILE)
        if not files.exists(self.sparkSession, recipe_path):
            raise ArtifactError(f"{path} holds no completely saved, fitted chain")
        return FittedChain(
            files.read_json(self.sparkSession, recipe_path), super().load(path).stages
        )


def _get_stage_type(stage: Configurable) -> str:
    return next(
        (
            name
            for name, stage_cls in STAGE_REGISTRY.items()
            if type(stage) is stage_cls
        ),
        type(stage).__name__,
    )
