"""Encode columns as class indices, one-hot slots and feature vectors.

Encodings are lookup tables applied with joins, so there is no limit on cardinality. They are
materialized before use: Spark broadcasts a small lookup table, and otherwise shuffles and splits
skewed partitions.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import Self

from pyspark.ml.functions import array_to_vector
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flowtally.frames import create_small_dataframe
from flowtally.functions.numbers import array_of, quoted
from flowtally.operators.ranking import with_rank
from flowtally.schema import FeatureRoles
from flowtally.storage import materialize

_COUNT_COLUMNS = ("learned_count", "total_count")
_IS_KNOWN = "code IS NOT NULL AND learned_count > 0"


def apply_schema(
    df: DataFrame, column_types: Mapping[str, str], strict: bool = False
) -> DataFrame:
    """Rename and cast all columns by position, raising if the column count does not match.

    A value that cannot be cast becomes null, or raises an error in strict mode, whether or not
    ANSI mode is on.
    """
    if len(df.columns) != len(column_types):
        raise ValueError(
            f"Expected {len(column_types)} columns, but found {len(df.columns)}."
        )

    def cast_column(name: str) -> Column:
        value = F.col(name)
        cast_value = F.col(name).try_cast(column_types[name])
        if strict:
            error = F.raise_error(f"A value of {name} is no {column_types[name]}.")
            cast_value = F.when(value.isNotNull(), F.coalesce(cast_value, error))
        return cast_value.alias(name)

    return df.toDF(*column_types).select(*map(cast_column, column_types))


def class_list(df: DataFrame, column: str) -> DataFrame:
    """Return `class_index`, name and `count` per non-null class; the most frequent has index 0."""
    counts = df.where(F.col(column).isNotNull()).groupBy(column).count()
    ranked = with_rank(counts, [], [F.desc("count"), F.asc(column)])
    return ranked.select(
        (F.col("rank") - 1).cast("int").alias("class_index"), column, "count"
    )


@dataclass(frozen=True)
class CategoryEncoder:
    """Map the codes of categorical features to one-hot slots.

    A feature with k known codes assigns them slots 0 to k - 1 by descending frequency, with ties
    broken lexicographically. Slot k is reserved for null and unseen codes.
    """

    code_counts: DataFrame
    known: DataFrame
    reserved_slots: dict[str, int]

    @classmethod
    def learn(
        cls, df: DataFrame, categorical_cols: Sequence[str], fit_condition: Column
    ) -> Self:
        """Fit on the rows matching `fit_condition` in one scan. The columns must share a type."""
        code_counts = materialize(
            df.select(fit_condition.alias("_learned"), *categorical_cols)
            .unpivot("_learned", list(categorical_cols), "feature", "code")
            .groupBy("feature", "code")
            .agg(
                F.count_if("_learned").alias("learned_count"),
                F.count("*").alias("total_count"),
            )
        )
        order_by = [F.desc("learned_count"), F.col("code").cast("string")]
        ranked = with_rank(code_counts.where(_IS_KNOWN), ["feature"], order_by)
        known_codes = materialize(
            ranked.selectExpr(
                "feature", "int(rank - 1) AS slot", "code", *_COUNT_COLUMNS
            )
        )
        cardinalities = dict(known_codes.groupBy("feature").count().collect())
        return cls(
            code_counts,
            known_codes,
            {name: cardinalities.get(name, 0) for name in categorical_cols},
        )

    def width(self, feature: str) -> int:
        return self.reserved_slots[feature] + 1

    def encode(self, df: DataFrame) -> DataFrame:
        """Add `<feature>_slot`, the active index in each categorical feature's one-hot block."""
        for name, reserved_slot in self.reserved_slots.items():
            slot_lookup = self.known.where(F.col("feature") == name).select(
                F.col("code").alias(name), F.col("slot").alias(f"{name}_slot")
            )
            df = df.join(slot_lookup, name, "left").fillna(
                {f"{name}_slot": reserved_slot}
            )
        return df

    def usage(self) -> DataFrame:
        """Return training and total row counts per slot, including empty reserved slots."""
        spark = self.known.sparkSession
        reserved_counts = (
            create_small_dataframe(
                spark, self.reserved_slots.items(), "feature string, slot int"
            )
            .unionByName(
                self.code_counts.where(f"NOT ({_IS_KNOWN})"), allowMissingColumns=True
            )
            .fillna(0, _COUNT_COLUMNS)
            .groupBy("feature")
            .agg(
                F.max("slot").alias("slot"),
                *(F.sum(name).alias(name) for name in _COUNT_COLUMNS),
            )
        )
        return self.known.unionByName(reserved_counts, allowMissingColumns=True)


def has_no_missing_values(df: DataFrame, columns: Sequence[str]) -> Column:
    """Check that none of the given columns is null or NaN."""
    column_types = dict(df.dtypes)
    checks = [f"{quoted(name)} IS NOT NULL" for name in columns]
    checks += [
        f"NOT isnan({quoted(name)})"
        for name in columns
        if column_types[name] in ("double", "float")
    ]
    return F.expr(" AND ".join(checks))


def assemble_dense(
    df: DataFrame, keep_cols: Sequence[str], features: Sequence[str]
) -> DataFrame:
    """Return `keep_cols` and the feature array `values`, dropping rows with missing features."""
    return df.where(has_no_missing_values(df, features)).select(
        *keep_cols, array_of(features).alias("values")
    )


def assemble_one_hot(
    df: DataFrame,
    keep_cols: Sequence[str],
    roles: FeatureRoles,
    encoder: CategoryEncoder,
) -> DataFrame:
    """Return `keep_cols` and a sparse feature vector (`size`, `indices`, `values`).

    Numeric features come first, followed by the one-hot blocks. Rows with a missing numeric value
    are dropped; a null categorical value maps to the reserved slot.
    """
    size = len(roles.numeric)
    indices = [str(position) for position in range(size)]
    for name in roles.categories:
        indices.append(f"{size} + {quoted(name + '_slot')}")
        size += encoder.width(name)
    ones = F.array_repeat(F.lit(1.0), len(roles.categories))
    assembled = df.where(has_no_missing_values(df, roles.numeric)).select(
        *keep_cols,
        *roles.categories,
        F.concat(array_of(roles.numeric), ones).alias("values"),
    )
    return encoder.encode(assembled).selectExpr(
        *map(quoted, keep_cols),
        f"{size} AS size",
        f"array({', '.join(indices)}) AS indices",
        "values",
    )


def to_mllib_vectors(vectors: DataFrame) -> DataFrame:
    """Convert assembled dense or sparse vectors to the `features` column for MLlib estimators."""
    if "indices" not in vectors.columns:
        return vectors.withColumn("features", array_to_vector("values")).drop("values")
    # This struct matches MLlib's sparse vector layout, so an identity mapInArrow converts the type.
    sparse_struct = F.struct(
        F.lit(0).cast("byte").alias("type"), "size", "indices", "values"
    )
    passthrough_df = vectors.drop("size", "indices", "values")
    struct_df = vectors.select(
        *map(quoted, passthrough_df.columns), sparse_struct.alias("features")
    )
    return struct_df.mapInArrow(
        lambda batches: batches, passthrough_df.schema[:].add("features", VectorUDT())
    )


def explode_nonzero_entries(vectors: DataFrame) -> DataFrame:
    """Explode dense or sparse vectors into one (`position`, `value`) row per non-zero entry."""
    if "indices" in vectors.columns:
        entries = F.inline(F.arrays_zip("indices", "values"))
    else:
        entries = F.posexplode("values")
    keep_cols = [name for name in vectors.columns if name not in ("indices", "values")]
    return vectors.select(*keep_cols, entries.alias("position", "value")).where(
        F.col("value") != 0
    )
