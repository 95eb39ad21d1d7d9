"""Queries that validate and load CSV and sparse-vector lines."""

from pyspark.sql import DataFrame, SparkSession

from flowtally.jobs import ingest
from flowtally.plans import sql_fragments as sql
from flowtally.schema import DECLARED_TYPES, POSITIONAL_TYPES, COLUMN_COUNT
from flowtally.sinks.reports import OutputFolder
from flowtally.sources import csv_files
from flowtally.sources.csv_records import Layout
from flowtally.sources.sparse_vectors import explode_vector_entries
from flowtally.sources.tables import read_repartitioned, table_path


def _split_fields_sql(table: str) -> str:
    return f"(SELECT *, string_split(line, ',') AS fields FROM {table} WHERE trim(line, ' ') <> '')"


def _typed_columns_sql(schema: Layout) -> str:
    return ", ".join(
        f'{sql.parse(f"fields[{position}]", data_type)} AS "{name}"'
        for position, (name, data_type) in enumerate(schema.items(), start=1)
    )


def csv_typed_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the coded files with the declared schema, keeping malformed rows with null fields."""
    return ingest.load_typed(
        table_path(data_dir, "coded_csv_lines"), OutputFolder.scratch(spark)
    )


CSV_TYPED_LOAD_SQL = f"SELECT {_typed_columns_sql(DECLARED_TYPES)} FROM {_split_fields_sql('coded_csv_lines')}"


def csv_bad_line_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the location and reason for each coded line that would fail strict training."""
    lines_path = table_path(data_dir, "coded_csv_lines")
    return ingest.load_complete(lines_path, OutputFolder.scratch(spark)).drop("line")


CSV_BAD_LINE_QUARANTINE_SQL = f"""
    WITH checked AS (
        SELECT line_id, file_name, len(fields)::INT AS field_count, place,
            {sql.texts(DECLARED_TYPES.values())}[place] AS kind,
            CASE WHEN coalesce(fields[place], '') = '' THEN 'missing'
                 WHEN kind = 'double' AND fields[place] = 'NaN' THEN 'nan'
                 WHEN kind = 'double' AND {sql.parse("fields[place]", "double")} IS NULL
                   OR kind = 'bigint' AND {sql.parse("fields[place]", "bigint")} IS NULL
                 THEN 'unparsable' END AS fault
        FROM {_split_fields_sql("coded_csv_lines")}, range(1, {COLUMN_COUNT + 1}) AS places(place)
    )
    SELECT line_id, file_name, field_count, count(*)::INT AS bad_fields,
        {sql.texts(DECLARED_TYPES)}[min(place)] AS first_bad_column, arg_min(fault, place) AS reason
    FROM checked WHERE fault IS NOT NULL GROUP BY line_id, file_name, field_count
"""


def csv_width_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each schemaless file's column count and count the ragged rows that the check misses."""
    return csv_files.compute_file_widths(
        read_repartitioned(spark, data_dir, "named_csv_lines"), COLUMN_COUNT
    )


CSV_WIDTH_CHECK_SQL = f"""
    SELECT file_name, arg_min(len(fields), line_id)::INT AS width,
        coalesce(width = {COLUMN_COUNT}, false) AS accepted, count(fields) AS data_lines,
        count(*) FILTER (len(fields) < {COLUMN_COUNT}) AS short_lines,
        count(*) FILTER (len(fields) > {COLUMN_COUNT}) AS long_lines
    FROM (SELECT DISTINCT file_name FROM named_csv_lines)
    LEFT JOIN {_split_fields_sql("named_csv_lines")} USING (file_name) GROUP BY file_name
"""

_ACCEPTED_FIELDS = f"""(
    SELECT file_name, fields FROM {_split_fields_sql("named_csv_lines")}
    JOIN ({CSV_WIDTH_CHECK_SQL}) USING (file_name) WHERE accepted
)"""


def csv_type_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer column types per accepted file to locate non-numeric values in numeric columns."""
    accepted_lines, _ = csv_files.validate_file_widths(
        read_repartitioned(spark, data_dir, "named_csv_lines"), COLUMN_COUNT
    )
    return csv_files.infer_types(accepted_lines, list(POSITIONAL_TYPES), ["file_name"])


CSV_TYPE_INFERENCE_SQL = f"""
    WITH cells AS (
        SELECT file_name, place, nullif(fields[place], '') AS text
        FROM {_ACCEPTED_FIELDS}, range(1, {COLUMN_COUNT + 1}) AS places(place)
    )
    SELECT file_name, (place - 1)::INT AS position,
        {sql.texts(POSITIONAL_TYPES)}[place] AS column_name,
        CASE count(text) WHEN 0 THEN 'string'
            WHEN count({sql.parse("text", "int")}) THEN 'int'
            WHEN count({sql.parse("text", "bigint")}) THEN 'bigint'
            WHEN count({sql.parse("text", "double")}) THEN 'double'
            ELSE 'string' END AS inferred_type,
        count(*) - count(text) AS null_count
    FROM cells GROUP BY file_name, place
"""


def csv_inferred_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the accepted files into one table with a schema inferred from all rows."""
    accepted_lines, _ = csv_files.validate_file_widths(
        read_repartitioned(spark, data_dir, "named_csv_lines"), COLUMN_COUNT
    )
    return csv_files.parse_with_inferred_schema(accepted_lines, list(POSITIONAL_TYPES))


def csv_labelled_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the schemaless files into one table with positional column names and a binary label."""
    lines_path = table_path(data_dir, "named_csv_lines")
    return ingest.load_labelled(lines_path, OutputFolder.scratch(spark))


CSV_LABELLED_LOAD_SQL = f"""
    SELECT *, {sql.label("class_label")} AS label
    FROM (SELECT {_typed_columns_sql(POSITIONAL_TYPES)} FROM {_ACCEPTED_FIELDS})
"""


def sparse_vector_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse labelled sparse-vector text into numeric entries, quarantining malformed lines."""
    lines = read_repartitioned(spark, data_dir, "vector_lines")
    return explode_vector_entries(
        ingest.load_vectors(lines, OutputFolder.scratch(spark)), "folder"
    )


SPARSE_VECTOR_LOAD_SQL = f"""
    WITH shaped AS MATERIALIZED (
        SELECT line_id, folder, regexp_extract_all(line, '[^ ]+') AS pieces FROM vector_lines
        WHERE regexp_full_match(line, ' *{sql.NUMBER}( +{sql.INTEGER}:{sql.NUMBER})* *')
    ), parsed AS (
        SELECT line_id, folder, pieces[1]::DOUBLE AS label,
            [split_part(pair, ':', 1)::DOUBLE FOR pair IN pieces[2:]] AS indices,
            [split_part(pair, ':', 2)::DOUBLE FOR pair IN pieces[2:]] AS numbers
        FROM shaped
    ), well_formed AS (
        SELECT *, coalesce(max(indices[-1]) OVER (PARTITION BY folder), 0)::INT AS dimension
        FROM parsed
        WHERE indices = list_sort(list_distinct([i FOR i IN indices IF i BETWEEN 1 AND 2147483647]))
    )
    SELECT line_id, folder, label, dimension,
        (unnest(if(len(indices) > 0, indices, [NULL])) - 1)::INT AS feature,
        unnest(numbers) AS value
    FROM well_formed
"""
