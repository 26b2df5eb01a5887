"""Helpers for conforming DataFrames to a declared schema."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def conform_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Select the schema's columns by name, in schema order, and cast them to the declared types."""
    return df.selectExpr(
        *(f"CAST({f.name} AS {f.dataType.simpleString()}) AS {f.name}" for f in schema)
    )


def create_empty_df(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Create a DataFrame with the given schema that the optimizer knows to be empty."""
    fields = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return conform_to_schema(
        spark.range(0).selectExpr(*(f"NULL AS {name}" for name in fields.names)), fields
    ).limit(0)
