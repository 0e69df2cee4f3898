"""Comparison and hashing for any data type, including maps, for which Spark supports neither."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, MapType, StructType


def to_comparable(value: Column, data_type: DataType) -> Column:
    """Recursively replace each map in ``value`` with a sorted array of its entries."""
    if "map<" not in data_type.simpleString():
        return value
    if isinstance(data_type, MapType):
        entry_type = (
            StructType().add("key", data_type.keyType).add("value", data_type.valueType)
        )
        return F.sort_array(to_comparable(F.map_entries(value), ArrayType(entry_type)))
    if isinstance(data_type, ArrayType):
        return F.transform(
            value, lambda element: to_comparable(element, data_type.elementType)
        )
    fields = [to_comparable(value[f.name], f.dataType).alias(f.name) for f in data_type]
    return F.when(value.isNotNull(), F.struct(*fields))


def row_hash(df: DataFrame) -> Column:
    """Return a 64-bit hash of all columns in ``df``."""
    return F.xxhash64(to_comparable(F.struct("*"), df.schema))
