"""Exact profiling statistics for every column of a table, computed in a single scan."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from smeltery.functions.text import is_blank


def value_counts(df: DataFrame) -> DataFrame:
    """Return the ``count`` of each ``value`` (as a string, nulls included) per ``column_name``."""
    columns = df.columns
    grouping_column = F.coalesce(
        *(F.when(F.grouping(name) == 0, name) for name in columns)
    )
    counts_df = df.groupingSets([[name] for name in columns], *columns).agg(
        grouping_column.alias("_column"), F.count("*").alias("_count")
    )
    value = F.coalesce(*(F.col(name).cast("string") for name in columns))
    return counts_df.select("_column", value, "_count").toDF(
        "column_name", "value", "count"
    )


def profile_columns(df: DataFrame) -> DataFrame:
    """Return one row per column with null, distinct, top-value and blank counts and length bounds.

    Blank counts and length bounds are null for non-string columns.
    """
    string_columns = [
        field.name for field in df.schema if field.dataType == StringType()
    ]
    is_string = F.col("column_name").isin(string_columns)
    value, count = F.col("value"), F.col("count")
    length = F.when(is_string, F.length(value).cast("long"))
    # Add a zero-count null per column so that an empty table still gets a row for every column.
    placeholders_df = df.sparkSession.range(1, numPartitions=1).select(
        F.explode(F.lit(df.columns)).alias("column_name"), F.lit(0).alias("count")
    )
    return (
        value_counts(df)
        .unionByName(placeholders_df, allowMissingColumns=True)
        .groupBy("column_name")
        .agg(
            F.sum(count).alias("row_count"),
            F.sum(F.when(value.isNull(), count)).alias("null_count"),
            F.count(value).alias("distinct_count"),
            F.max(F.when(value.isNotNull(), count).otherwise(0)).alias("top_count"),
            F.sum(F.when(is_string & is_blank(value), count).when(is_string, 0)).alias(
                "blank_count"
            ),
            F.min(length).alias("min_length"),
            F.max(length).alias("max_length"),
        )
    )
