"""Random forest classifier that separates real secrets from false positives."""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import xxhash64

from examlake.llm.columns import text_or_empty
from examlake.llm.secrets.candidates import Finding
from examlake.llm.secrets.features import FeatureExtractor
from examlake.runtime import create_scratch_dir


@dataclass(frozen=True)
class SecretModel:
    """A fitted random forest flattened into per-node arrays, so a task can scan and score in a single pass."""

    extract: FeatureExtractor
    roots: np.ndarray
    feature: np.ndarray
    threshold: np.ndarray
    left: np.ndarray
    right: np.ndarray
    probability: np.ndarray

    def score(self, findings: Sequence[Finding]) -> np.ndarray:
        """Return the probability that each finding is a real secret. Traversal is vectorized across all trees."""
        if not findings:
            return np.empty(0)
        features = np.array([self.extract(finding) for finding in findings])
        nodes = np.tile(self.roots, (len(findings), 1))
        while (is_internal := self.feature[nodes] >= 0).any():
            goes_left = (
                np.take_along_axis(features, self.feature[nodes], axis=1)
                <= self.threshold[nodes]
            )
            nodes = np.where(
                is_internal,
                np.where(goes_left, self.left[nodes], self.right[nodes]),
                nodes,
            )
        return self.probability[nodes].mean(axis=1)


def fit_secret_model(
    labelled_df: DataFrame,
    max_findings: int = 100_000,
    n_trees: int = 32,
    max_depth: int = 10,
    seed: int = 0,
) -> SecretModel:
    """Train on findings with columns ``path``, ``before``, ``value``, ``after`` and the label ``is_secret``.

    Findings are deduplicated, and at most ``max_findings`` are sampled by hash. Unlabelled rows are dropped
    and null strings are treated as empty. Both classes must be present.
    """
    spark = labelled_df.sparkSession
    df = labelled_df.select(
        *(text_or_empty(name).alias(name) for name in Finding._fields), "is_secret"
    ).dropna()
    sample = df.distinct().orderBy(xxhash64(*df.columns)).limit(max_findings).collect()
    findings = [Finding(*row[:-1]) for row in sample]
    labels = [bool(row.is_secret) for row in sample]
    if len(set(labels)) < 2:
        raise ValueError("Training needs both real secrets and false positives.")

    extractor = FeatureExtractor(findings, labels)
    features_df = spark.createDataFrame(
        pa.table(
            {"values": list(map(extractor, findings)), "label": np.array(labels, float)}
        )
    )
    # Bagging samples per partition, so fixed partitioning makes the forest reproducible across clusters.
    train_df = features_df.select(
        array_to_vector("values").alias("features"), "label"
    ).coalesce(1)
    forest = RandomForestClassifier(
        numTrees=n_trees,
        maxDepth=max_depth,
        featureSubsetStrategy="onethird",
        seed=seed,
    )

    model_dir = f"{create_scratch_dir(spark, 'forest')}/model"
    forest.fit(train_df).save(model_dir)
    nodes = spark.read.parquet(f"{model_dir}/data").selectExpr(
        "treeID AS tree",
        "nodeData.id",
        "nodeData.split.featureIndex AS feature",
        "coalesce(get(nodeData.split.leftCategoriesOrThreshold, 0), 0) AS threshold",
        "nodeData.leftChild AS left",
        "nodeData.rightChild AS right",
        "nodeData.impurityStats[1] / (nodeData.impurityStats[0] + nodeData.impurityStats[1]) AS probability",
    )
    sorted_nodes = nodes.toArrow().sort_by([("tree", "ascending"), ("id", "ascending")])
    _, ids, feature, threshold, left, right, probability = (
        column.to_numpy() for column in sorted_nodes.columns
    )
    offsets = np.arange(len(ids)) - ids
    return SecretModel(
        extractor,
        np.unique(offsets),
        feature,
        threshold,
        offsets + left,
        offsets + right,
        probability,
    )
