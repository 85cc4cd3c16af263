"""The churn model: a saved MLlib pipeline that carries its own feature list.

Stages:

1. :class:`MissingAwareEncoder` - reads the named feature columns in the
   stored order, rounds them to single precision (what the learner is trained
   on), treats NaN and infinities as missing, and builds the feature vector.
   Trees cannot take nulls, so a missing cell is encoded the way
   "missingness incorporated in attributes" does it: a feature that had
   missing cells in train appears twice, once with missing as -1e39 and once
   as +1e39. Both values lie outside the float range, so they never collide
   with data, and a split on either copy sends missing rows to the side that
   fits best. Features without missing cells in train get the low copy only.
2. ``GBTClassificationModel`` - binary boosted trees from MLlib.

Scoring takes any DataFrame that has the feature columns by name (extra
columns pass through, absent ones are an error), so training, batch scoring
and request scoring share one code path. The pipeline saves and loads with
MLlib's writers; the encoder's parameters hold the feature list.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark import keyword_only
from pyspark.ml import PipelineModel, Transformer
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnlake import config
from churnlake.functions.numbers import finite_or_null
from churnlake.operators.prepare import spread_rows
from churnlake.session import ensure_checkpoint_dir

MISSING_LOW = -1e39
MISSING_HIGH = 1e39

# Layout of the saved pipeline; part of every model-store key, so a stored
# model is only reused by code that builds and reads the same stages.
MODEL_FORMAT = "encoder-gbt-1"


class MissingAwareEncoder(Transformer, DefaultParamsReadable, DefaultParamsWritable):
    """Named feature columns to one vector, with two-sided missing encoding."""

    inputCols = Param(
        Params._dummy(), "inputCols", "ordered feature names", typeConverter=TypeConverters.toListString
    )
    missingCols = Param(
        Params._dummy(),
        "missingCols",
        "features that had missing cells in train",
        typeConverter=TypeConverters.toListString,
    )
    outputCol = Param(Params._dummy(), "outputCol", "vector column", typeConverter=TypeConverters.toString)

    @keyword_only
    def __init__(self, *, inputCols=None, missingCols=None, outputCol="features"):
        super().__init__()
        self._setDefault(missingCols=[], outputCol="features")
        self._set(**self._input_kwargs)

    @keyword_only
    def setParams(self, *, inputCols=None, missingCols=None, outputCol="features"):
        return self._set(**self._input_kwargs)

    def features(self) -> list[str]:
        return list(self.getOrDefault(self.inputCols))

    def encoded_width(self) -> int:
        return len(self.features()) + len(self.getOrDefault(self.missingCols))

    def _transform(self, dataset: DataFrame) -> DataFrame:
        missing = set(self.getOrDefault(self.missingCols))
        cells, fills = [], []
        for name in self.features():
            for fill in (MISSING_LOW, MISSING_HIGH)[: 2 if name in missing else 1]:
                cells.append(F.col(name).cast("double"))
                fills.append(F.lit(fill))
        # One function for all cells: written out for each, the generated code is
        # too long for the JVM to compile, and every row is interpreted.
        encoded = F.zip_with(
            F.array(*cells),
            F.array(*fills),
            lambda cell, fill: F.coalesce(finite_or_null(cell.cast("float").cast("double")), fill),
        )
        return dataset.withColumn(self.getOrDefault(self.outputCol), array_to_vector(encoded))


@dataclass(frozen=True)
class TreeSettings:
    """Boosted-tree settings; defaults are those of the churn model."""

    trees: int = config.GBT_TREES
    depth: int = config.GBT_DEPTH
    step: float = config.GBT_STEP
    subsample: float = config.GBT_SUBSAMPLE
    feature_subset: str = config.GBT_FEATURE_SUBSET
    seed: int = config.GBT_SEED
    max_bins: int = 32

    def estimator(self, label: str) -> GBTClassifier:
        return GBTClassifier(
            labelCol=label,
            featuresCol="features",
            maxIter=self.trees,
            maxDepth=self.depth,
            stepSize=self.step,
            subsamplingRate=self.subsample,
            featureSubsetStrategy=self.feature_subset,
            seed=self.seed,
            maxBins=self.max_bins,
            lossType="logistic",
            checkpointInterval=10,
        )


class ChurnModel:
    """A fitted pipeline plus convenience methods for scoring and saving."""

    def __init__(self, pipeline: PipelineModel):
        self.pipeline = pipeline

    @property
    def encoder(self) -> MissingAwareEncoder:
        return self.pipeline.stages[0]

    @property
    def trees(self) -> GBTClassificationModel:
        return self.pipeline.stages[-1]

    @property
    def features(self) -> list[str]:
        """Ordered feature names the model reads."""
        return self.encoder.features()

    @property
    def num_features(self) -> int:
        return len(self.features)

    def score(self, df: DataFrame, out: str = "probability") -> DataFrame:
        """``df`` plus ``out`` = P(label = 1), a DOUBLE in [0, 1]."""
        scored = self.pipeline.transform(df)
        prob = vector_to_array(F.col("probability")).getItem(1)
        keep = [F.col(c) for c in df.columns if c != out]
        return scored.select(*keep, prob.alias(out))

    def save(self, path: str) -> None:
        self.pipeline.write().overwrite().save(path)

    @classmethod
    def load(cls, path: str, spark: SparkSession | None = None) -> "ChurnModel":
        """Load a saved model, in a given session or the active one; a missing
        or damaged folder raises ValueError."""
        try:
            reader = PipelineModel.read()
            pipeline = (reader.session(spark) if spark else reader).load(path)
        except Exception as exc:
            raise ValueError(f"no readable churn model at {path}: {exc}") from exc
        stages = pipeline.stages
        if len(stages) != 2 or not isinstance(stages[0], MissingAwareEncoder) or not isinstance(
            stages[1], GBTClassificationModel
        ):
            raise ValueError(f"{path} does not hold a churn model pipeline")
        return cls(pipeline)


def columns_with_missing(df: DataFrame, columns: Sequence[str]) -> list[str]:
    """Features with at least one null, NaN or infinite cell (one aggregation;
    one flag per column reaches the driver)."""
    if not columns:
        return []
    flags = df.agg(
        *[
            F.max(finite_or_null(F.col(c).cast("float").cast("double")).isNull().cast("int")).alias(
                f"m{i}"
            )
            for i, c in enumerate(columns)
        ]
    ).first()
    return [c for i, c in enumerate(columns) if flags[f"m{i}"]]


def fit_churn_model(
    train: DataFrame,
    features: Sequence[str],
    label: str = config.LABEL,
    settings: TreeSettings = TreeSettings(),
) -> ChurnModel:
    """Fit boosted trees of ``label`` on ``features`` of ``train``.

    ``train`` holds numeric feature columns and an integer 0/1 label; rows
    with another label must be removed first. Raises when there are no rows
    or only one class.
    """
    features = list(features)
    rows = train.select(*features, F.col(label).cast("double").alias(label))
    classes = {r[0]: r[1] for r in rows.groupBy(label).count().collect()}
    if not classes:
        raise ValueError("no training rows with a usable label")
    if set(classes) - {0.0, 1.0}:
        raise ValueError(f"labels must be 0 or 1, found {sorted(classes)}")
    if len(classes) < 2:
        raise ValueError(f"training rows hold one class only: {sorted(classes)}")
    # Every job of every tree has the tasks of these rows.
    rows = spread_rows(rows, sum(classes.values()))
    encoder = MissingAwareEncoder(
        inputCols=features, missingCols=columns_with_missing(rows, features)
    )
    encoded = encoder.transform(rows).select("features", label)
    # The periodic checkpoints of the running predictions need a folder.
    ensure_checkpoint_dir(train.sparkSession)
    encoded.persist()
    try:
        trees = settings.estimator(label).fit(encoded)
    finally:
        encoded.unpersist()
    return ChurnModel(PipelineModel(stages=[encoder, trees]))
