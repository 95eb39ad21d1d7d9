"""Retrain a tree and promote it only if it outperforms the active version on later traffic."""

from collections.abc import Iterator

from pyspark.sql import Column, DataFrame, SparkSession

from flowtally import storage
from flowtally.frames import create_small_dataframe
from flowtally.models.tree import Tree, load_tree, trees_to_df
from flowtally.models.tree_family import fit_trees
from flowtally.models.tree_inspection import count_classes_per_node
from flowtally.schema import FEATURES


class TreeRegistry:
    """Stores versions of a named tree as tables for batch scoring, and tracks the active version.

    Each switch adds a marker, and the latest complete marker determines the active version. An
    interruption at any point therefore leaves either the old or the new tree active.
    """

    def __init__(self, spark: SparkSession, path: str, name: str):
        self._spark = spark
        self._path = str(path).rstrip("/")
        self._name = name

    def path_of(self, version: int) -> str:
        return f"{self._path}/versions/{version}"

    def add(self, tree: Tree) -> int:
        """Save a tree as the next version without activating it, and return the version number."""
        version = max(self._numbers("versions"), default=0) + 1
        nodes_df = trees_to_df(self._spark, {self._name: tree})
        nodes_df.coalesce(1).write.parquet(self.path_of(version))
        return version

    def load(self, version: int) -> Tree:
        return load_tree(self._spark.read.parquet(self.path_of(version)), self._name)

    def switch_to(self, version: int) -> None:
        switch_id = max(self._numbers("switches"), default=0) + 1
        storage.write_marker(
            self._spark, f"{self._path}/switches/{switch_id}", {"version": version}
        )

    def in_use(self) -> int:
        for switch_id in sorted(self._numbers("switches"), reverse=True):
            if marker := storage.read_marker(
                self._spark, f"{self._path}/switches/{switch_id}"
            ):
                return marker["version"]
        raise ValueError(f"No tree of {self._path} is in use.")

    def _numbers(self, folder: str) -> list[int]:
        return [
            int(name)
            for name in storage.list_names(self._spark, f"{self._path}/{folder}")
        ]


def retrain_and_promote(
    records: DataFrame, train_condition: Column, store: TreeRegistry
) -> DataFrame:
    """Fit a challenger where `train_condition` is true, and evaluate it where that is false.

    The challenger is promoted if its test accuracy exceeds that of the active version. Returns the
    stored nodes of both, with the counts of test records and correct predictions at each node.
    """
    versions = [store.in_use()]
    ((challenger, train_metrics, _),) = fit_trees(records, FEATURES, [train_condition])
    if train_metrics.rows:
        versions.append(store.add(challenger))
    trees = {version: store.load(version) for version in versions}
    test_counts = dict(
        zip(
            versions,
            count_classes_per_node(
                records.where(~train_condition), list(trees.values()), "label"
            ),
        )
    )
    store.switch_to(
        max(versions, key=lambda version: trees[version].correct(test_counts[version]))
    )

    def iter_node_rows(version: int) -> Iterator[tuple]:
        tree = trees[version]
        counts = test_counts[version]
        is_active = version == store.in_use()
        correct_by_leaf = {
            leaf: counts[leaf][prediction]
            for leaf, prediction in tree.predictions.items()
        }
        for path in tree.nodes:
            node = (
                path,
                *tree.splits.get(path, (None, None)),
                tree.predictions.get(path),
            )
            correct_count = sum(
                count
                for leaf, count in correct_by_leaf.items()
                if leaf.startswith(path)
            )
            yield version, *node, counts[path].total(), correct_count, is_active

    return create_small_dataframe(
        records.sparkSession,
        (row for version in versions for row in iter_node_rows(version)),
        "version int, node_path string, feature string, threshold double, prediction double,"
        " test_count long, correct_count long, in_use boolean",
    )
