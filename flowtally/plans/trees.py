"""Queries that train decision trees on connection records or apply stored trees."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowtally.jobs import prepare, scoring, tree_studies
from flowtally.jobs.promotion import TreeRegistry, retrain_and_promote
from flowtally.jobs.runs import DEFAULT_RUNS, FIRST_TREE_SEED
from flowtally.models import tree_inspection
from flowtally.models.tree import load_tree, load_trees
from flowtally.operators.splits import generate_run_seeds
from flowtally.plans import sql_fragments as sql
from flowtally.plans.features import DICTIONARY_CUTOFF
from flowtally.schema import FEATURES
from flowtally.sinks.reports import OutputFolder
from flowtally.sources.tables import read_repartitioned, read_table
from flowtally.storage import scratch_path

LIVE_TREE = "live"
DEEPEST_SWEPT = 10
LEADING_FEATURES = ("src_bytes", "dst_host_same_src_port_rate", "dst_host_rerror_rate")


def _read_training_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return prepare.prepare_labelled_records(
        read_repartitioned(spark, data_dir, "connection_records")
    )


def tree_structure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a tree on all valid records, and return its splits and leaves."""
    return tree_studies.train_tree(
        _read_training_records(spark, data_dir), OutputFolder.scratch(spark)
    )


def tree_holdout_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a tree on one seeded training split, and score every training and test record."""
    return tree_studies.holdout_predictions(
        _read_training_records(spark, data_dir), FIRST_TREE_SEED
    )


def tree_multiclass_confusion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a multiclass tree on the raw attack labels, and return its confusion matrix."""
    records = _read_training_records(spark, data_dir)
    return tree_studies.class_confusion(records, "attack", FIRST_TREE_SEED)


def tree_top_split_stability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the stability of the tree's top split features across ten seeded runs."""
    seeds = generate_run_seeds(DEFAULT_RUNS, FIRST_TREE_SEED)
    return tree_studies.top_split_stability(
        _read_training_records(spark, data_dir), seeds
    )


def tree_depth_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return training and test accuracy for tree depths 1 to 10 on a single split."""
    records = _read_training_records(spark, data_dir)
    return tree_studies.depth_sweep(records, DEEPEST_SWEPT, FIRST_TREE_SEED)


def tree_feature_subsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run an ablation study to test whether the top three features carry most of the signal."""
    subsets = {
        "all": FEATURES,
        "top_three": LEADING_FEATURES,
        "the_rest": set(FEATURES) - set(LEADING_FEATURES),
    }
    records = _read_training_records(spark, data_dir)
    return tree_studies.compare_feature_subsets(records, subsets, FIRST_TREE_SEED)


def tree_per_service(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a separate tree for each network service, regardless of its record count."""
    records = _read_training_records(spark, data_dir)
    return tree_studies.train_tree_per_group(
        records, "service", OutputFolder.scratch(spark)
    )


def unseen_attack_detection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate detection of unseen attacks by holding each attack type out of training in turn."""
    records = _read_training_records(spark, data_dir)
    return tree_studies.evaluate_unseen_attack_types(
        records, OutputFolder.scratch(spark)
    )


def tree_retrain_promotion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Retrain on pre-cutoff records; promote the new tree if it beats the live one on the rest."""
    registry = TreeRegistry(spark, scratch_path(spark, "models"), LIVE_TREE)
    registry.switch_to(
        registry.add(load_tree(read_table(spark, data_dir, "stored_trees"), LIVE_TREE))
    )
    is_before_cutoff = F.col("captured_at") < DICTIONARY_CUTOFF
    return retrain_and_promote(
        _read_training_records(spark, data_dir), is_before_cutoff, registry
    )


def tree_batch_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify all connections with the live tree, and save the predictions."""
    tree = load_tree(read_table(spark, data_dir, "stored_trees"), LIVE_TREE)
    records = read_table(spark, data_dir, "connection_records")
    return scoring.score_with_tree(records, tree, OutputFolder.scratch(spark))


TREE_BATCH_SCORING_SQL = f"""
    SELECT record_id, node_path, prediction FROM {sql.TREE_VISITS}
    WHERE tree_name = '{LIVE_TREE}' AND is_leaf
"""

_NODE_TRAFFIC = f"""(
    SELECT tree_name, node_path, feature, threshold, nodes.prediction,
        count(*) FILTER (label = 1) AS ones, count(*) FILTER (label = 0) AS zeros
    FROM stored_trees AS nodes LEFT JOIN {sql.TREE_VISITS} USING (tree_name, node_path) GROUP BY ALL
)"""


def tree_leaf_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract one rule per leaf of the stored trees, with record and correct prediction counts."""
    records = prepare.prepare_labelled_records(
        read_table(spark, data_dir, "connection_records")
    )
    trees = load_trees(read_table(spark, data_dir, "stored_trees"))
    return tree_inspection.extract_leaf_rules(records, trees)


TREE_LEAF_RULES_SQL = f"""
    SELECT leaf.tree_name, leaf.node_path, step.feature,
        max(step.threshold) FILTER (starts_with(leaf.node_path, step.node_path || 'R')) AS above,
        min(step.threshold) FILTER (starts_with(leaf.node_path, step.node_path || 'L')) AS at_most,
        leaf.prediction, ones + zeros AS row_count,
        CASE leaf.prediction WHEN 1 THEN ones WHEN 0 THEN zeros ELSE 0 END AS correct_count
    FROM {_NODE_TRAFFIC} AS leaf JOIN stored_trees AS step
        ON leaf.tree_name = step.tree_name AND starts_with(leaf.node_path, step.node_path)
    WHERE leaf.feature IS NULL AND step.feature IS NOT NULL GROUP BY ALL
"""


def tree_feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute feature importances for each stored tree on the current connection records."""
    records = prepare.prepare_labelled_records(
        read_table(spark, data_dir, "connection_records")
    )
    trees = load_trees(read_table(spark, data_dir, "stored_trees"))
    return tree_inspection.feature_importance(records, trees)


TREE_FEATURE_IMPORTANCE_SQL = f"""
    WITH nodes AS MATERIALIZED (
        SELECT *, 2 * ones * zeros / greatest(ones + zeros, 1) AS impurity FROM {_NODE_TRAFFIC}
    ), features AS (
        SELECT p.tree_name, p.feature, count(*) AS splits,
            sum(p.impurity - l.impurity - r.impurity) AS decrease
        FROM nodes AS p
        JOIN nodes AS l ON l.tree_name = p.tree_name AND l.node_path = p.node_path || 'L'
        JOIN nodes AS r ON r.tree_name = p.tree_name AND r.node_path = p.node_path || 'R'
        GROUP BY p.tree_name, p.feature
    )
    SELECT *, decrease / nullif(sum(decrease) OVER (PARTITION BY tree_name), 0) AS importance
    FROM features
"""
