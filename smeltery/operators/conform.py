"""Schema validation and enforcement, column defaults and null handling."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from smeltery.errors import SchemaDriftError


def validate_schema(actual: StructType, expected: StructType) -> None:
    """Raise ``SchemaDriftError`` listing any missing columns, extra columns and type mismatches.

    Column order and nullability are ignored.
    """
    actual_types = {field.name: field.dataType.simpleString() for field in actual}
    expected_types = {field.name: field.dataType.simpleString() for field in expected}
    errors = [
        f"unexpected column {name}"
        for name in actual_types
        if name not in expected_types
    ]
    for name, data_type in expected_types.items():
        if name not in actual_types:
            errors.append(f"missing column {name}")
        elif actual_types[name] != data_type:
            errors.append(
                f"column {name} is {actual_types[name]} instead of {data_type}"
            )
    if errors:
        raise SchemaDriftError("; ".join(errors))


def merge_schemas(existing: StructType, incoming: StructType) -> StructType:
    """Return the ``existing`` schema with any new columns from ``incoming`` appended."""
    return StructType(
        [*existing, *(field for field in incoming if field.name not in existing.names)]
    )


def conform_to_schema(
    df: DataFrame, schema: StructType, defaults: Mapping[str, Column]
) -> DataFrame:
    """Select and cast the columns of ``schema``, applying defaults with SQL INSERT semantics.

    A missing column gets its default, or null if it has none. Explicit nulls are preserved.
    """

    def conform_column(field: StructField) -> Column:
        is_present = field.name in df.columns
        value = (
            F.col(field.name) if is_present else defaults.get(field.name, F.lit(None))
        )
        return value.cast(field.dataType).alias(field.name)

    return df.select(*map(conform_column, schema))


def apply_null_policy(
    df: DataFrame,
    required: Sequence[str] = (),
    fill_values: Mapping[str, object] | None = None,
) -> DataFrame:
    """Drop rows with a null in any ``required`` column, then fill nulls from ``fill_values``."""
    for name in required:
        df = df.where(F.col(name).isNotNull())
    filled = {
        name: F.coalesce(name, F.lit(value))
        for name, value in (fill_values or {}).items()
    }
    return df.withColumns(filled)
