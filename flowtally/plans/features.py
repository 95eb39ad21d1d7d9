"""Queries that profile, encode and split the connection records."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flowtally.functions.labels import attack_label
from flowtally.jobs import prepare
from flowtally.jobs.runs import DEFAULT_RUNS, FIRST_TREE_SEED
from flowtally.jobs.vector_training import store_vectors, train_on_vectors
from flowtally.operators import profile, splits
from flowtally.operators.encoding import CategoryEncoder, explode_nonzero_entries
from flowtally.plans import sql_fragments as sql
from flowtally.schema import (
    CATEGORICAL_FEATURES,
    DECLARED_ROLES,
    DECLARED_TYPES,
    FEATURES,
    NUMERIC_FEATURES,
    POSITIONAL_TYPES,
)
from flowtally.sinks.reports import OutputFolder
from flowtally.sources.tables import read_repartitioned, read_table
from flowtally.storage import materialize

# Category encoders are fitted on records before this date; later records may have unseen codes.
DICTIONARY_CUTOFF = date(2025, 3, 22)
LISTED_CLASSES = 100
BINS = 32


def _read_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "connection_records")


def _is_before_cutoff() -> Column:
    return F.expr(f"captured_at < TIMESTAMP_NTZ '{DICTIONARY_CUTOFF}'")


def class_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count records per raw class, per binary label and overall; return the first 100 classes."""
    class_counts = materialize(
        profile.class_counts(_read_records(spark, data_dir), "attack")
    )
    return profile.summarize_classes(class_counts, "attack", LISTED_CLASSES)


CLASS_PROFILE_SQL = f"""
    SELECT attack, label, count(*) AS count,
        sum(count(*)) OVER (PARTITION BY label)::BIGINT AS label_count,
        sum(count(*)) OVER ()::BIGINT AS total_count
    FROM (SELECT attack, {sql.label()} AS label FROM connection_records)
    GROUP BY attack, label ORDER BY attack NULLS FIRST LIMIT {LISTED_CLASSES}
"""


def positional_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert typed records to the positional schema for a union with loaded schemaless files."""
    return prepare.as_positional(
        _read_records(spark, data_dir).drop("record_id", "captured_at")
    )


_POSITIONAL_COLUMNS = ", ".join(
    f'"{declared_name}"::{data_type} AS {name}'
    for declared_name, (name, data_type) in zip(
        DECLARED_TYPES, POSITIONAL_TYPES.items()
    )
)
POSITIONAL_RECORDS_SQL = f"""
    SELECT {_POSITIONAL_COLUMNS}, {sql.label()} AS label FROM connection_records
"""


def label_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each record a class index, ordered by descending class frequency."""
    indexed = prepare.index_classes(
        _read_records(spark, data_dir), OutputFolder.scratch(spark)
    )
    return indexed.select("record_id", "attack", "class_index")


LABEL_INDEX_SQL = """
    SELECT record_id, attack, class_index FROM connection_records JOIN (
        SELECT attack, (row_number() OVER (ORDER BY count(*) DESC, attack) - 1)::INT AS class_index
        FROM connection_records WHERE attack IS NOT NULL GROUP BY attack
    ) USING (attack)
"""


def category_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit category indices on pre-cutoff records and return their pre-cutoff and total counts."""
    return CategoryEncoder.learn(
        _read_records(spark, data_dir), CATEGORICAL_FEATURES, _is_before_cutoff()
    ).usage()


_SLOTS = f"""
    codes AS (
        SELECT record_id, coalesce(captured_at < TIMESTAMP '{DICTIONARY_CUTOFF}', false) AS early,
            unnest({sql.texts(CATEGORICAL_FEATURES)}) AS feature, unnest([{", ".join(CATEGORICAL_FEATURES)}]) AS code
        FROM connection_records
    ), known AS (
        SELECT feature, code,
            row_number() OVER (PARTITION BY feature ORDER BY count(*) DESC, code::TEXT) - 1 AS place
        FROM codes WHERE early AND code IS NOT NULL GROUP BY feature, code
    ), sizes AS (
        SELECT feature, count(code) AS reserved
        FROM (SELECT unnest({sql.texts(CATEGORICAL_FEATURES)}) AS feature)
        LEFT JOIN known USING (feature) GROUP BY feature
    ), slots AS (
        SELECT record_id, early, feature, coalesce(place, reserved)::INT AS slot,
            (reserved + 1)::INT AS width
        FROM codes LEFT JOIN known USING (feature, code) JOIN sizes USING (feature)
    )
"""

CATEGORY_INDEX_SQL = f"""
    WITH {_SLOTS}, entries AS (
        SELECT feature, place::INT AS slot, code FROM known
        UNION ALL SELECT feature, reserved::INT, NULL FROM sizes
    )
    SELECT feature, slot, code, count(*) FILTER (early) AS learned_count,
        count(record_id) AS total_count
    FROM entries LEFT JOIN slots USING (feature, slot) GROUP BY feature, slot, code
"""


def one_hot_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each record's one-hot indices and widths, fitting the encoder on pre-cutoff data."""
    records = _read_records(spark, data_dir)
    encoder = CategoryEncoder.learn(records, CATEGORICAL_FEATURES, _is_before_cutoff())
    one_hot_cols = (
        column
        for name in CATEGORICAL_FEATURES
        for column in (
            f"{name}_slot",
            F.lit(encoder.width(name)).alias(f"{name}_width"),
        )
    )
    return encoder.encode(records).select("record_id", *one_hot_cols)


_BLOCK_COLUMNS = ", ".join(
    f"max({field}) FILTER (feature = '{name}') AS {name}_{field}"
    for name in CATEGORICAL_FEATURES
    for field in ("slot", "width")
)
ONE_HOT_ENCODE_SQL = f"""
    WITH {_SLOTS} SELECT record_id, {_BLOCK_COLUMNS} FROM slots GROUP BY record_id
"""


def assemble_strict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the non-zero entries of the 41-feature vectors used to train decision trees."""
    records = _read_records(spark, data_dir)
    return explode_nonzero_entries(
        prepare.assemble_for_trees(records, OutputFolder.scratch(spark))
    )


def _complete_entries_sql(names: tuple[str, ...]) -> str:
    return f"""(
        SELECT record_id, unnest(range({len(names)}))::INT AS position, unnest(vector) AS value
        FROM (SELECT record_id, {sql.values(names)} AS vector FROM connection_records)
        WHERE len([v FOR v IN vector IF NOT isnan(v)]) = {len(names)}
    )"""


ASSEMBLE_STRICT_SQL = (
    f"SELECT * FROM {_complete_entries_sql(FEATURES)} WHERE value <> 0"
)


def assemble_lenient(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the non-zero entries of sparse vectors built from numeric and one-hot features."""
    records = _read_records(spark, data_dir)
    output = OutputFolder.scratch(spark)
    return explode_nonzero_entries(
        prepare.assemble_for_logistic(records, _is_before_cutoff(), output)
    )


ASSEMBLE_LENIENT_SQL = f"""
    WITH {_SLOTS}, numbers AS {_complete_entries_sql(NUMERIC_FEATURES)}, entries AS (
        SELECT * FROM numbers WHERE value <> 0
        UNION ALL
        SELECT record_id, {len(NUMERIC_FEATURES)} + slot - width + sum(width) OVER (
            PARTITION BY record_id ORDER BY list_position({sql.texts(CATEGORICAL_FEATURES)}, feature)
        ), 1
        FROM slots WHERE record_id IN (SELECT record_id FROM numbers)
    )
    SELECT record_id, (SELECT {len(NUMERIC_FEATURES)} + sum(reserved + 1) FROM sizes)::INT AS size,
        position::INT AS position, value
    FROM entries
"""


def holdout_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each record to the training or test set using a seeded 70/30 split."""
    train, test = splits.split(
        _read_records(spark, data_dir), "record_id", FIRST_TREE_SEED
    )
    return train.selectExpr("record_id", "'train' AS side").union(
        test.selectExpr("record_id", "'test' AS side")
    )


def repeated_holdout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each record's train/test assignment in ten independent seeded 70/30 splits."""
    seeds = splits.generate_run_seeds(DEFAULT_RUNS, FIRST_TREE_SEED)
    return splits.repeated_splits(
        _read_records(spark, data_dir).select("record_id"), "record_id", seeds
    )


def feature_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each feature's missing count, range, mean and standard deviation by binary label."""
    records = read_repartitioned(spark, data_dir, "connection_records")
    labelled = records.withColumn("label", attack_label("attack"))
    return profile.describe_features(labelled, FEATURES, ["label"])


FEATURE_PROFILE_SQL = f"""
    SELECT feature, label, count(v) AS finite_count, count(*) - count(v) AS missing_count,
        count(*) FILTER (v <> 0) AS nonzero_count, min(v) AS min, max(v) AS max, avg(v) AS mean,
        stddev_samp(v) AS stddev
    FROM (
        SELECT {sql.label()} AS label, unnest({sql.texts()}) AS feature,
            unnest([if(isfinite(x), x, NULL) FOR x IN {sql.values()}]) AS v
        FROM connection_records
    ) GROUP BY feature, label
"""


def feature_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise correlations among the numeric features and the label."""
    records = prepare.prepare_labelled_records(
        _read_records(spark, data_dir), NUMERIC_FEATURES
    )
    return profile.correlations(records, [*NUMERIC_FEATURES, "label"])


FEATURE_CORRELATIONS_SQL = f"""
    WITH variables AS (
        SELECT unnest({sql.texts([*NUMERIC_FEATURES, "label"])}) AS name,
            unnest(range(1, {len(NUMERIC_FEATURES) + 2})) AS place
    ), vectors AS (
        SELECT list_append({sql.values(NUMERIC_FEATURES)}, {sql.label()}) AS v
        FROM connection_records WHERE {sql.all_finite(NUMERIC_FEATURES)}
    )
    SELECT a.name AS first_name, b.name AS second_name,
        nullif(corr(v[a.place], v[b.place]), 'NaN'::DOUBLE) AS correlation
    FROM variables AS a JOIN variables AS b ON a.place < b.place, vectors GROUP BY a.name, b.name
"""


def feature_best_splits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each feature's best split by Gini gain over all candidate thresholds."""
    records = read_repartitioned(spark, data_dir, "connection_records")
    return profile.find_best_splits(prepare.prepare_labelled_records(records), FEATURES)


FEATURE_BEST_SPLITS_SQL = f"""
    WITH cells AS (
        SELECT {sql.label()} AS label, unnest({sql.texts()}) AS feature, unnest({sql.values()}) AS v
        FROM connection_records WHERE {sql.all_finite()}
    ), sides AS (
        SELECT feature, (v + lead(v) OVER ascending) / 2 AS threshold,
            sum(count(*)) OVER ascending AS n_left, sum(sum(label)) OVER ascending AS a_left,
            sum(count(*)) OVER entire AS n, sum(sum(label)) OVER entire AS a
        FROM cells GROUP BY feature, v
        WINDOW entire AS (PARTITION BY feature), ascending AS (PARTITION BY feature ORDER BY v)
    ), best AS (
        SELECT feature, threshold, n_left::BIGINT AS left_count, 2 / n * (
            a * (n - a) / n - a_left * (n_left - a_left) / n_left
            - (a - a_left) * (n - n_left - a + a_left) / (n - n_left)
        ) AS gain
        FROM sides WHERE threshold IS NOT NULL
        QUALIFY rank() OVER (PARTITION BY feature ORDER BY round(gain, 14) DESC, threshold) = 1
    )
    SELECT feature, threshold, coalesce(gain, 0) AS gain, left_count
    FROM (SELECT unnest({sql.texts()}) AS feature) LEFT JOIN best USING (feature)
"""


def approx_bin_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the approximate edges of 32 equal-frequency bins for each feature."""
    return profile.compute_bin_edges(
        read_repartitioned(spark, data_dir, "connection_records"), FEATURES, BINS
    )


def feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure feature drift between pre- and post-cutoff records to decide when to retrain."""
    records = read_repartitioned(spark, data_dir, "connection_records")
    return profile.compute_drift(
        records, DECLARED_ROLES, F.col("captured_at") >= DICTIONARY_CUTOFF
    )


FEATURE_DRIFT_SQL = f"""
    WITH cells AS (
        SELECT captured_at >= '{DICTIONARY_CUTOFF}' AS later, unnest({sql.texts()}) AS feature,
            unnest({sql.values()}) AS value
        FROM connection_records
    ), totals AS (
        SELECT feature, count(*) FILTER (NOT later AND isfinite(value)) AS earlier_count,
            count(*) FILTER (later AND isfinite(value)) AS later_count,
            count(*) FILTER (NOT later) - earlier_count AS earlier_missing,
            count(*) FILTER (later) - later_count AS later_missing
        FROM cells GROUP BY feature
    ), shares AS (
        SELECT feature, value, count(*) FILTER (NOT later) AS before,
            count(*) FILTER (later) AS after,
            before / any_value(earlier_count) - after / any_value(later_count) AS gap
        FROM cells JOIN totals USING (feature)
        WHERE isfinite(value) AND earlier_count > 0 AND later_count > 0 GROUP BY feature, value
    ), placed AS (
        SELECT *, sum(gap) OVER (own ORDER BY value) AS running_gap,
            value NOT BETWEEN min(value) FILTER (before > 0) OVER own
                AND max(value) FILTER (before > 0) OVER own AS outside
        FROM shares WINDOW own AS (PARTITION BY feature)
    )
    SELECT * FROM totals LEFT JOIN (
        SELECT feature,
            if(feature IN {CATEGORICAL_FEATURES}, sum(abs(gap)) / 2, max(abs(running_gap))) AS distance,
            sum(after * if(feature IN {CATEGORICAL_FEATURES}, before = 0, outside)::INT)::BIGINT
                AS unseen_count
        FROM placed GROUP BY feature
    ) USING (feature)
"""


def stored_vector_training(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and store feature vectors once, then use them to fit and apply both models."""
    records = read_repartitioned(spark, data_dir, "connection_records")
    is_before_cutoff = F.col("captured_at") < DICTIONARY_CUTOFF
    return train_on_vectors(
        store_vectors(records, is_before_cutoff, OutputFolder.scratch(spark))
    )
