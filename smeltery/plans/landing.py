"""Queries over customer export files, stored one row per line in ``landing_lines``."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from smeltery.customers import CUSTOMER_SCHEMA
from smeltery.jobs.loading import load_exports
from smeltery.plans import inputs
from smeltery.reports.quality import profile_json_fields
from smeltery.session import choose_task_count
from smeltery.sources.files import read_dataset
from smeltery.sources.lake import BAD_LINES, LANDED
from smeltery.sources.scratch import create_scratch_folder


def enforce_schema_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enforce the customer schema on CSV exports and return parsed and quarantined lines."""
    return _load_landing_files(spark, data_dir, "csv")


def enforce_schema_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enforce the customer schema on JSON exports and return parsed and quarantined lines."""
    return _load_landing_files(spark, data_dir, "jsonl")


def enforce_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load CSV and JSON exports into the same typed and quarantine tables."""
    return _load_landing_files(spark, data_dir, "csv", "jsonl")


_LINES_SQL = r"""
    SELECT file_name, line
    FROM (SELECT file_name, unnest(regexp_split_to_array(raw_line, '[\r\n]')) AS line
          FROM landing_lines)
    WHERE trim(line, ' ') <> ''"""
_TYPED_RECORDS_SQL = r"""
    judged AS (
        SELECT *, CASE
            WHEN is_record IS NOT TRUE THEN 'malformed'
            WHEN kinds_fit AND regexp_full_match(f[1], '-?[0-9]+')
                AND try_cast(f[1] AS BIGINT) IS NOT NULL
                AND (f[5] IS NULL OR year(try_cast(f[5] AS TIMESTAMP)) > 0 AND regexp_full_match(
                    f[5], '\d{4}-\d\d-\d\d[T ]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?'))
            THEN 'ok' ELSE 'bad_value' END AS status
        FROM records)
    SELECT status, try_cast(f[1] AS BIGINT) AS id, f[2] AS name, f[3] AS email, f[4] AS country,
        try_cast(f[5] AS TIMESTAMP) AS updated_at, NULL AS raw_line
    FROM judged WHERE status = 'ok'
    UNION ALL SELECT status, NULL, NULL, NULL, NULL, NULL, line FROM judged WHERE status <> 'ok'"""
TYPED_CSV_LINES_SQL = f"""
    WITH records AS (
        SELECT line, true AS kinds_fit,
            regexp_full_match(line || ',', '(("([^"]|"")*"|[^",]*),){{5}}') AS is_record,
            [nullif(CASE WHEN x LIKE '"%' THEN replace(x[2:-2], '""', '"') ELSE x END, '')
             FOR x IN regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^",]*),', 1)] AS f
        FROM ({_LINES_SQL})
        WHERE file_name LIKE '%.csv' AND line <> 'id,name,email,country,updated_at'),
    {_TYPED_RECORDS_SQL}"""
TYPED_JSON_LINES_SQL = f"""
    WITH objects AS (
        SELECT row_number() OVER () AS n, line,
            CASE WHEN json_valid(line) AND regexp_matches(line, '^\\s*[{{]') THEN line END AS doc
        FROM ({_LINES_SQL}) WHERE file_name LIKE '%.jsonl'),
    members AS (
        SELECT n, m.key, arg_max(m.type, m.id) AS kind, arg_max_null(m.value ->> '$', m.id) AS text
        FROM objects, json_each(doc) m GROUP BY ALL),
    records AS (
        SELECT line, doc IS NOT NULL AS is_record,
            bool_and(key NOT IN ('name', 'email', 'country', 'updated_at')
                OR kind IN ('VARCHAR', 'NULL')) AS kinds_fit,
            [max(text) FILTER (key = 'id'), max(text) FILTER (key = 'name'),
             max(text) FILTER (key = 'email'), max(text) FILTER (key = 'country'),
             max(text) FILTER (key = 'updated_at')] AS f
        FROM objects LEFT JOIN members USING (n) GROUP BY n, line, doc),
    {_TYPED_RECORDS_SQL}"""
TYPED_LINES_SQL = f"({TYPED_CSV_LINES_SQL}) UNION ALL ({TYPED_JSON_LINES_SQL})"


def landing_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the fields and types in JSON exports, marking which fields the schema declares."""
    return profile_json_fields(
        _read_landing_lines(spark, data_dir, "jsonl"), CUSTOMER_SCHEMA.names
    )


JSON_FIELD_PROFILE_SQL = r"""
    WITH objects AS (
        SELECT file_name, line_no, CASE WHEN json_valid(raw_line) THEN raw_line END AS doc
        FROM landing_lines WHERE file_name LIKE '%.jsonl' AND regexp_matches(raw_line, '^\s*[{]')),
    members AS (
        SELECT file_name, line_no, m.key AS field_name, lower(arg_max(m.type, m.id)) AS kind
        FROM objects, json_each(doc) m GROUP BY ALL)
    SELECT field_name,
        CASE WHEN kind = 'varchar' THEN 'string'
            WHEN kind IN ('bigint', 'ubigint', 'double') THEN 'number' ELSE kind END AS json_type,
        count(*) AS line_count, count(DISTINCT file_name) AS file_count,
        min(file_name) AS first_file,
        field_name IN ('id', 'name', 'email', 'country', 'updated_at') AS declared
    FROM members GROUP BY 1, 2"""


def _read_landing_lines(
    spark: SparkSession, data_dir: str, file_format: str
) -> DataFrame:
    lines_df = read_dataset(spark, data_dir, "landing_lines")
    return lines_df.where(F.col("file_name").endswith(f".{file_format}"))


def _load_landing_files(
    spark: SparkSession, data_dir: str, *file_formats: str
) -> DataFrame:
    lake = inputs.create_empty_lake(spark)
    for file_format in file_formats:
        load_exports(
            lake,
            _write_landing_files(_read_landing_lines(spark, data_dir, file_format)),
            file_format,
        )
    valid_df = lake[LANDED].read().select(F.lit("ok").alias("status"), "*")
    return valid_df.unionByName(lake[BAD_LINES].read(), allowMissingColumns=True)


def _write_landing_files(lines_df: DataFrame) -> str:
    """Write the lines to evenly sized text files and return the output directory."""
    spark = lines_df.sparkSession
    raw_line = F.col("raw_line")
    output_dir = create_scratch_folder(spark, "exports")
    # Put a newline before a leading byte order mark, which readers strip at the start of a file.
    bom_safe_line = F.when(
        raw_line.startswith("\ufeff"), F.concat(F.lit("\n"), raw_line)
    ).otherwise(raw_line)
    repartitioned_df = lines_df.repartition(
        choose_task_count(spark, lines_df.count()), "file_name", "line_no"
    )
    repartitioned_df.select(bom_safe_line).write.mode("append").text(output_dir)
    return output_dir
