"""Numeric transforms that are fitted once, saved with their pipeline, and can be undone.

Both are ordinary Spark ML stages: ``fit`` reads the training rows, the fitted stage is saved and loaded with the pipeline
it belongs to, and ``transform`` needs nothing but its saved numbers.
"""

from __future__ import annotations

from pyspark import keyword_only
from pyspark.ml import Estimator, Model
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.param.shared import HasInputCol, HasInputCols, HasOutputCol, HasOutputCols
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bizlens.operators.quantiles import exact_quantiles

#: Columns that vary less than this are centred but not scaled.
LEAST_SPREAD = 1e-9
DIGITS = 9


class ColumnScaler(Estimator, HasInputCols, HasOutputCols, DefaultParamsReadable, DefaultParamsWritable):
    """Learns the mean and population standard deviation of each input column; nulls are left out."""

    @keyword_only
    def __init__(self, *, inputCols: list[str] | None = None, outputCols: list[str] | None = None):
        super().__init__()
        self._set(**self._input_kwargs)

    def _fit(self, dataset: DataFrame) -> ScaledColumns:
        names = self.getInputCols()
        row = dataset.agg(*[F.avg(c).alias(f"m{i}") for i, c in enumerate(names)], *[F.stddev_pop(c).alias(f"s{i}") for i, c in enumerate(names)]).first()
        if None in tuple(row):
            raise ValueError("every column to scale needs a value")
        spreads = [row[f"s{i}"] for i in range(len(names))]
        return ScaledColumns(inputCols=names, outputCols=self.getOutputCols(), centres=[row[f"m{i}"] for i in range(len(names))],
                             spreads=[s if s >= LEAST_SPREAD else 1.0 for s in spreads])


class ScaledColumns(Model, HasInputCols, HasOutputCols, DefaultParamsReadable, DefaultParamsWritable):
    """Adds (value - centre) / spread of each input column; ``inverse`` gives the stage that turns them back."""

    centres = Param(Params._dummy(), "centres", "value that becomes 0", TypeConverters.toListFloat)
    spreads = Param(Params._dummy(), "spreads", "distance that becomes 1", TypeConverters.toListFloat)

    @keyword_only
    def __init__(self, *, inputCols: list[str] | None = None, outputCols: list[str] | None = None,
                 centres: list[float] | None = None, spreads: list[float] | None = None):
        super().__init__()
        self._set(**self._input_kwargs)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        stages = zip(self.getInputCols(), self.getOutputCols(), self.getOrDefault("centres"), self.getOrDefault("spreads"))
        return dataset.withColumns({new: (F.col(old) - F.lit(m)) / F.lit(s) for old, new, m, s in stages})

    def inverse(self, outputCols: list[str]) -> ScaledColumns:
        """The stage that recovers the original values from this one's outputs."""
        centres, spreads = self.getOrDefault("centres"), self.getOrDefault("spreads")
        return ScaledColumns(inputCols=self.getOutputCols(), outputCols=outputCols, centres=[-m / s for m, s in zip(centres, spreads)],
                             spreads=[1 / s for s in spreads])


class PercentileRanker(Estimator, HasInputCol, HasOutputCol, DefaultParamsReadable, DefaultParamsWritable):
    """Learns the exact 1st to 99th percentiles of a column."""

    @keyword_only
    def __init__(self, *, inputCol: str | None = None, outputCol: str | None = None):
        super().__init__()
        self._set(**self._input_kwargs)

    def _fit(self, dataset: DataFrame) -> PercentileRanks:
        edges = exact_quantiles(dataset, self.getInputCol(), [i / 100 for i in range(1, 100)])
        return PercentileRanks(inputCol=self.getInputCol(), outputCol=self.getOutputCol(), edges=[e for e in edges if e is not None])


class PercentileRanks(Model, HasInputCol, HasOutputCol, DefaultParamsReadable, DefaultParamsWritable):
    """Adds one plus the number of percentiles below the value, compared to nine decimals; null for null."""

    edges = Param(Params._dummy(), "edges", "percentiles, ascending", TypeConverters.toListFloat)

    @keyword_only
    def __init__(self, *, inputCol: str | None = None, outputCol: str | None = None, edges: list[float] | None = None):
        super().__init__()
        self._set(**self._input_kwargs)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        value = F.round(F.col(self.getInputCol()).cast("double"), DIGITS)
        edges = F.array(*[F.lit(round(e, DIGITS)) for e in self.getOrDefault("edges")]).cast("array<double>")
        below = F.size(F.filter(edges, lambda e: e < value))
        return dataset.withColumn(self.getOutputCol(), F.when(value.isNotNull(), below + 1))
