"""Fit a single decision tree with MLlib. For multiple trees or many classes, see `tree_family`."""

import re
from collections import Counter
from collections.abc import Sequence

from pyspark.ml import Pipeline
from pyspark.ml.classification import (
    DecisionTreeClassificationModel,
    DecisionTreeClassifier,
)
from pyspark.ml.feature import StringIndexerModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowtally.frames import cached, limit_partition_size
from flowtally.functions.numbers import array_of
from flowtally.models.tree import ROOT, Split, Tree, TreeParams

# Cap each task at 128 MB of feature values. One input split of a compressed file holds many times that.
VALUES_PER_TASK = 16_000_000

_NODE = re.compile(r"^ *(?:If \(feature (\d+) <= (\S+)\)|Predict: \S+)$", re.MULTILINE)


def fit_tree(
    rows: DataFrame,
    features: Sequence[str],
    label: str = "label",
    limits: TreeParams = TreeParams(),
    seed: int = 0,
) -> Tree:
    """Fit a tree using Gini impurity. Expects finite features and non-null labels of any type.

    MLlib samples candidate thresholds per partition, so they depend on the input's partitioning.
    """
    input_df = rows.select(
        F.col(label).alias("class"), array_of(features).alias("values")
    )
    vectors_df = limit_partition_size(
        input_df, VALUES_PER_TASK // len(features)
    ).select(
        "class",
        F.col("class").cast("string").alias("name"),
        array_to_vector("values").alias("features"),
    )
    with cached(vectors_df):
        class_counts = vectors_df.groupBy("name", "class").count().collect()
        if len(class_counts) < 2:
            return Tree.fitted(
                {}, {ROOT: Counter({value: count for _, value, count in class_counts})}
            )
        indexer = StringIndexerModel.from_labels(
            sorted(row.name for row in class_counts), "name", "label"
        )
        classifier = DecisionTreeClassifier(
            maxDepth=limits.depth, maxBins=limits.bins, seed=seed, leafCol="leaf"
        )
        model = Pipeline(stages=[indexer, classifier]).fit(vectors_df)
        splits, leaves = _parse_tree_nodes(model.stages[-1], features)
        leaf_counts = {leaf: Counter() for leaf in leaves}
        leaf_counts_df = model.transform(vectors_df).groupBy("leaf", "class").count()
        for leaf, value, count in leaf_counts_df.collect():
            leaf_counts[leaves[int(leaf)]][value] = count
    return Tree.fitted(splits, leaf_counts)


def _parse_tree_nodes(
    model: DecisionTreeClassificationModel, features: Sequence[str]
) -> tuple[dict[str, Split], list[str]]:
    """Parse splits and leaves from the preorder debug string, as PySpark only exposes nodes as text."""
    splits, leaves, stack = {}, [], [ROOT]
    for feature_idx, threshold in _NODE.findall(model.toDebugString):
        path = stack.pop()
        if feature_idx:
            splits[path] = Split(features[int(feature_idx)], float(threshold))
            stack += [path + "R", path + "L"]
        else:
            leaves.append(path)
    return splits, leaves
