"""Supervised models that are trained once, saved, and then used to score new rows.

Feature expressions handle nulls and unseen values, so scoring never drops a row. Categorical
features are hashed, which keeps the model size independent of their cardinality.
"""

from __future__ import annotations

import math
from abc import ABC, abstractmethod
from dataclasses import dataclass
from typing import ClassVar, Self

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.feature import FeatureHasher, StringIndexer, VectorAssembler
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat_ws,
    exp,
    greatest,
    least,
    lit,
    log,
    log1p,
    lower,
    rand,
    substring_index,
    when,
)

from tallygate.functions.measures import (
    is_failed_call,
    context_tokens,
    qualified_tool_name,
)
from tallygate.functions.nulls import all_not_null
from tallygate.functions.numbers import INT_MAX
from tallygate.workspace import cached

_SEED = 7


@dataclass(frozen=True)
class Predictor(ABC):
    """Base class for a fitted pipeline and its features. An untrained predictor outputs null."""

    pipeline: PipelineModel | None

    output: ClassVar[str]
    output_type: ClassVar[str] = "double"
    max_examples: ClassVar[int | None] = None

    @classmethod
    def train(cls, rows: DataFrame, path: str, max_examples: int | None = None) -> Self:
        """Fit the pipeline on the labelled rows and save it to `path`, which must not exist.

        If `max_examples` is passed or set on the class, train on a random sample of at most that
        many rows.
        """
        features = (expr.alias(name) for name, expr in cls._features().items())
        labelled = rows.select(cls._label().alias("label"), *features).filter(
            all_not_null("label")
        )
        if sample_size := max_examples or cls.max_examples:
            sample = labelled.orderBy(rand(_SEED)).limit(sample_size)
            labelled = sample.repartition(
                rows.sparkSession.sparkContext.defaultParallelism
            )
        with cached(labelled) as examples:
            if not (example_count := examples.count()):
                return cls(None)
            Pipeline(stages=cls._stages(example_count)).fit(examples).save(str(path))
        # Reload the model so its training summary isn't serialized into every scoring task.
        return cls.load(path)

    @classmethod
    def load(cls, path: str) -> Self:
        """Load the predictor that `train` saved to `path`."""
        return cls(PipelineModel.load(str(path)))

    def score(self, rows: DataFrame) -> DataFrame:
        """Return `rows` with the prediction column appended."""
        if self.pipeline is None:
            return rows.withColumn(self.output, lit(None).cast(self.output_type))
        scored = self.pipeline.transform(rows.withColumns(self._features()))
        return scored.select(*rows.columns, self._prediction().alias(self.output))

    @staticmethod
    @abstractmethod
    def _label() -> Column:
        """Return the label expression. Rows with a null label are excluded from training."""

    @staticmethod
    @abstractmethod
    def _features() -> dict[str, Column]: ...

    @classmethod
    @abstractmethod
    def _stages(cls, example_count: int) -> list: ...

    @abstractmethod
    def _prediction(self) -> Column: ...


class WorkflowClassifier(Predictor):
    """Predicts a request's workflow from its token counts, latency and finish reason.

    Trained on requests that declare a workflow.
    """

    output, output_type = "predicted_workflow", "string"
    # Cap the training set: declared workflows are free text, and the model stores every label.
    max_examples = 200_000

    @staticmethod
    def _label() -> Column:
        return col("workflow_declared")

    @staticmethod
    def _features() -> dict[str, Column]:
        features = array(
            _log1p_size(context_tokens()),
            _log1p_size(col("completion_tokens")),
            _log1p_size(col("end_to_end_ms")),
            col("finish_reason").eqNullSafe("tool_calls").cast("double"),
        )
        return {"features": array_to_vector(features)}

    @classmethod
    def _stages(cls, example_count: int) -> list:
        forest = RandomForestClassifier(
            labelCol="label_no", numTrees=12, maxDepth=6, seed=_SEED
        )
        return [StringIndexer(inputCol="label", outputCol="label_no"), forest]

    def _prediction(self) -> Column:
        return lit(self.pipeline.stages[0].labels)[col("prediction").cast("int")]


class LatencyModel(Predictor):
    """Predicts the typical latency of a successful request from its model and token counts.

    Latency varies multiplicatively, so log latency is fitted with single-pass least squares.
    """

    output = "predicted_ms"

    @staticmethod
    def applies() -> Column:
        """Return a predicate for successful responses with a positive latency."""
        return (col("status") == "success") & (col("end_to_end_ms") > 0)

    @staticmethod
    def _label() -> Column:
        return when(LatencyModel.applies(), log("end_to_end_ms"))

    @staticmethod
    def _features() -> dict[str, Column]:
        prompt = col("prompt_tokens")
        completion = col("completion_tokens")
        token_features = array(
            *(
                _log1p_size(tokens) ** power
                for tokens in (prompt, completion)
                for power in (1, 2)
            ),
            *(tokens.isNull().cast("double") for tokens in (prompt, completion)),
        )
        return {
            "sizes": array_to_vector(token_features),
            "model_name": lower("model"),
            "offering": lower(concat_ws("/", "vendor", "model")),
        }

    @classmethod
    def _stages(cls, example_count: int) -> list:
        categorical_cols = ["model_name", "offering"]
        return [
            FeatureHasher(
                inputCols=categorical_cols, outputCol="models", numFeatures=512
            ),
            VectorAssembler(inputCols=["sizes", "models"], outputCol="features"),
            LinearRegression(
                solver="normal", regParam=0.1 / example_count, standardization=False
            ),
        ]

    def _prediction(self) -> Column:
        return exp(least(greatest("prediction", lit(0.0)), lit(math.log(INT_MAX))))


class ToolFailureRisk(Predictor):
    """Predicts a tool call's failure probability from features available before it runs."""

    output = "failure_risk"

    @staticmethod
    def applies() -> Column:
        """Return a predicate for calls with a known outcome."""
        return col("outcome") != "no_result"

    @staticmethod
    def _label() -> Column:
        return when(ToolFailureRisk.applies(), is_failed_call().cast("double"))

    @staticmethod
    def _features() -> dict[str, Column]:
        tool = coalesce(qualified_tool_name(), "tool_name")
        return {
            "tool": tool,
            "server": substring_index(tool, "__", 1),
            "via_proxy": all_not_null("server_id"),
        }

    @classmethod
    def _stages(cls, example_count: int) -> list:
        feature_cols = list(cls._features())
        # A fixed prior on each weight shrinks rare tools toward their server's failure rate.
        reg_param = 2 / example_count
        return [
            FeatureHasher(
                inputCols=feature_cols, outputCol="features", numFeatures=2**16
            ),
            LogisticRegression(
                regParam=reg_param, standardization=False, maxIter=15, tol=1e-4
            ),
        ]

    def _prediction(self) -> Column:
        return vector_to_array(col("probability"))[1]


def _log1p_size(size: Column) -> Column:
    """Return ln(1 + size), treating null and negative sizes as 0."""
    return log1p(greatest(size, lit(0)))
