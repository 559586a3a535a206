"""Gradient-boosted tree ensembles that can be truncated to their first N trees."""

from __future__ import annotations

from dataclasses import dataclass, replace
from functools import cached_property

from py4j.java_collections import JavaArray
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import DecisionTreeRegressionModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skipcast.models.matrix import VECTOR, FeatureMatrix
from skipcast.models.settings import BoostingSettings
from skipcast.schema import SCORE, TARGET

ROUND = "round_no"
MARGINS = "_margins"

_WEIGHT = "_weight"


@dataclass(frozen=True)
class BoostedTrees:
    """A fitted ensemble and its feature names."""

    ensemble: GBTClassificationModel
    features: tuple[str, ...]

    @property
    def rounds(self) -> int:
        """The number of trees."""
        return self.ensemble.getNumTrees

    def predict_proba(self, df: DataFrame, output_col: str = SCORE) -> DataFrame:
        """Add each row's predicted skip probability as ``output_col``."""
        probability = vector_to_array(F.col(self.ensemble.getProbabilityCol()))[1]
        return self.ensemble.transform(df).select(
            *df.columns, probability.alias(output_col)
        )

    def first(self, num_trees: int) -> BoostedTrees:
        """Return an ensemble truncated to its first ``num_trees`` trees.

        Dropped trees are excluded from scoring, saving and feature ranking. The required MLlib
        constructor is not exposed in Python, so it is called through the JVM.
        """
        if num_trees >= self.rounds:
            return self
        jvm = SparkSession.active()._jvm
        java_model = self.ensemble._java_obj

        def truncate_array(values: JavaArray) -> JavaArray:
            element_type = values.getClass().componentType()
            truncated = jvm.java.lang.reflect.Array.newInstance(element_type, num_trees)
            jvm.java.lang.System.arraycopy(values, 0, truncated, 0, num_trees)
            return truncated

        trees = truncate_array(java_model.trees())
        weights = truncate_array(java_model.treeWeights())
        truncated_model = jvm.org.apache.spark.ml.classification.GBTClassificationModel(
            java_model.uid(),
            trees,
            weights,
            java_model.numFeatures(),
            java_model.numClasses(),
        )
        return replace(
            self,
            ensemble=GBTClassificationModel(truncated_model).setFeaturesCol(VECTOR),
        )

    def advance_margins(self, df: DataFrame, rounds: range) -> DataFrame:
        """Set ``MARGINS`` to each row's cumulative margin after each of ``rounds``.

        Only the trees in ``rounds`` are evaluated. Unless the range starts at 0, ``df`` must
        contain the ``MARGINS`` of the immediately preceding rounds.
        """
        scored, weighted_predictions = df, []
        for i in rounds:
            tree, weight = self._weighted_trees[i]
            scored = (
                tree.setFeaturesCol(VECTOR)
                .setPredictionCol(f"_vote_{i}")
                .transform(scored)
            )
            weighted_predictions.append(weight * F.col(tree.getPredictionCol()))
        margins = F.aggregate(
            F.array(*weighted_predictions),
            F.slice(MARGINS, -1, 1) if rounds.start else F.array(F.lit(0.0)),
            lambda acc, x: F.array_append(acc, F.element_at(acc, -1) + x),
        )
        passthrough_cols = df.drop(MARGINS).columns
        return scored.select(
            *passthrough_cols, F.slice(margins, 2, len(rounds)).alias(MARGINS)
        )

    @cached_property
    def _weighted_trees(self) -> list[tuple[DecisionTreeRegressionModel, float]]:
        return list(zip(self.ensemble.trees, self.ensemble.treeWeights, strict=True))


def fit_boosted_trees(
    matrix: FeatureMatrix, settings: BoostingSettings, condition: Column | None = None
) -> BoostedTrees:
    """Fit all ``settings.rounds`` trees on labelled plays, optionally filtered by ``condition``."""
    train_df = (
        matrix.labelled if condition is None else matrix.labelled.filter(condition)
    )
    skip_weight = (
        matrix.balancing_weight
        if settings.skip_weight is None
        else settings.skip_weight
    )
    weight = F.when(F.col(TARGET) == 1, float(skip_weight)).otherwise(1.0)
    estimator = GBTClassifier(
        featuresCol=VECTOR,
        labelCol=TARGET,
        weightCol=_WEIGHT,
        maxIter=settings.rounds,
        maxDepth=settings.max_depth,
        stepSize=settings.learning_rate,
        subsamplingRate=settings.row_share,
        featureSubsetStrategy=str(float(settings.feature_share)),
        minInstancesPerNode=settings.min_leaf_rows,
        minInfoGain=settings.min_gain,
        maxBins=settings.max_bins,
        seed=settings.seed,
    )
    return BoostedTrees(
        estimator.fit(train_df.withColumn(_WEIGHT, weight)), matrix.features
    )
