"""Reading the input tables with a schema check."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from pulsekit.schemas import TABLES


class SchemaMismatch(ValueError):
    """A required column is missing or has another type than declared."""


def check_schema(df: DataFrame, schema: T.StructType, source: str = "input") -> DataFrame:
    """Fail unless ``df`` has every column of ``schema`` with its exact type.

    Returns ``df`` projected onto the declared columns in declared order, so a
    table with extra columns still loads and later stages read only what they
    use.
    """
    actual = {f.name: f.dataType for f in df.schema.fields}
    problems = []
    for field in schema.fields:
        if field.name not in actual:
            problems.append(f"missing column {field.name}")
        elif actual[field.name] != field.dataType:
            problems.append(
                f"column {field.name} is {actual[field.name].simpleString()}, "
                f"expected {field.dataType.simpleString()}")
    if problems:
        raise SchemaMismatch(f"{source}: " + "; ".join(problems))
    return df.select(*[field.name for field in schema.fields])


def load_table(spark: SparkSession, path: str, schema: T.StructType,
               fmt: str = "parquet") -> DataFrame:
    """Scan one table and check it against its declared schema."""
    return check_schema(spark.read.format(fmt).load(path), schema, path)


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Load input table ``name`` stored as ``<data_dir>/<name>.parquet``."""
    return load_table(spark, f"{data_dir.rstrip('/')}/{name}.parquet", TABLES[name])
