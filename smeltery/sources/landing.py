"""Parse line-delimited export files against a declared schema.

Every line gets a ``status``: 'ok' lines have typed values, 'malformed' lines cannot be parsed as a
record, and 'bad_value' lines have an invalid field. The last two keep only ``raw_line``.
"""

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, NumericType, StructField, StructType

from smeltery.functions import records


def read_lines(spark: SparkSession, uri: str) -> DataFrame:
    """Read the files at ``uri`` into a ``raw_line`` column, skipping empty and space-only lines."""
    return spark.read.text(uri).toDF("raw_line").where(F.trim("raw_line") != "")


def parse_csv_lines(
    lines: DataFrame, schema: StructType, required: Sequence[str]
) -> DataFrame:
    """Parse CSV lines whose fields are in schema order. Header lines are skipped.

    Fields may be quoted, with inner quotes doubled. An empty field is null; nothing is trimmed.
    """
    line, fields = F.col("raw_line"), F.col("_fields")
    parsed = lines.where(line != ",".join(schema.names)).withColumn(
        "_fields", records.split_csv_fields(line)
    )
    raw_columns = [
        records.csv_text(F.get(fields, i)).alias(name)
        for i, name in enumerate(schema.names)
    ]
    is_well_formed = fields.isNotNull() & (F.size(fields) == len(schema))
    return _cast_and_validate(
        parsed, raw_columns, is_well_formed, F.lit(True), schema, required
    )


def parse_json_lines(
    lines: DataFrame, schema: StructType, required: Sequence[str]
) -> DataFrame:
    """Parse lines that each contain one JSON object.

    Keys are case-sensitive, unknown keys are ignored and duplicate keys take the last value.
    Numbers may be quoted; strings must be quoted.
    """
    members = F.col("_members")
    parsed = lines.withColumn(
        "_members", records.parse_json_object(F.col("raw_line"))
    ).withColumns(
        {name: records.get_json_field(members, F.lit(name)) for name in schema.names}
    )
    raw_columns = [records.json_text(F.col(name)).alias(name) for name in schema.names]
    type_checks = [
        records.json_type(F.col(f.name)).isin(_allowed_json_types(f)) for f in schema
    ]
    return _cast_and_validate(
        parsed,
        raw_columns,
        members.isNotNull(),
        reduce(and_, type_checks),
        schema,
        required,
    )


LINE_PARSERS = {"csv": parse_csv_lines, "jsonl": parse_json_lines}


def _allowed_json_types(field: StructField) -> list[str]:
    if isinstance(field.dataType, NumericType):
        return ["null", "string", "number"]
    if isinstance(field.dataType, BooleanType):
        return ["null", "boolean"]
    return ["null", "string"]


def _cast_and_validate(
    lines: DataFrame,
    raw_columns: Sequence[Column],
    is_well_formed: Column,
    types_match: Column,
    schema: StructType,
    required: Sequence[str],
) -> DataFrame:
    raw = F.col("_text")
    typed = F.col("_value")
    status = F.col("status")
    typed_columns = [
        records.strict_cast(raw[f.name], f.dataType).alias(f.name) for f in schema
    ]
    field_checks = [
        typed[name].isNotNull() | (raw[name].isNull() & F.lit(name not in required))
        for name in schema.names
    ]
    status_expr = F.when(~is_well_formed, "malformed").when(
        reduce(and_, field_checks, types_match), "ok"
    )
    return (
        lines.withColumn("_text", F.struct(*raw_columns))
        .withColumn("_value", F.struct(*typed_columns))
        .withColumn("status", status_expr.otherwise("bad_value"))
        .select(
            status,
            *(F.when(status == "ok", typed[name]).alias(name) for name in schema.names),
            F.when(status != "ok", F.col("raw_line")).alias("raw_line"),
        )
    )
