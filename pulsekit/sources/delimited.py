"""Semicolon-delimited text exports with a header and multi-line quoted fields."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

#: Options shared by reading and writing the exports: ';' between fields,
#: '"' around fields holding ';', '"' or a line break, inner quotes doubled.
DIALECT = {"sep": ";", "quote": '"', "escape": '"', "header": "true", "encoding": "UTF-8"}


#: Stands for NULL when reading, so that only an unquoted empty field is NULL
#: and a quoted empty field stays an empty string.
NULL_MARK = "\u0000"


def load_delimited(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read an export with the declared schema, failing on malformed records.

    Quoted fields may span lines (blank lines included); white space is kept
    as it is; an empty unquoted field is NULL and ``""`` is an empty string.
    A record with a wrong field count, a value that does not fit its type or
    a header that does not match the schema fails the read.
    """
    return (spark.read.options(**DIALECT)
            .option("multiLine", "true")
            .option("mode", "FAILFAST")
            .option("enforceSchema", "false")
            .option("ignoreLeadingWhiteSpace", "false")
            .option("ignoreTrailingWhiteSpace", "false")
            .option("nullValue", NULL_MARK)
            .option("emptyValue", "")
            .schema(schema)
            .csv(path))


def write_delimited(df: DataFrame, path: str) -> None:
    """Write ``df`` in the same dialect as one file, white space kept."""
    (df.coalesce(1).write.mode("overwrite").options(**DIALECT)
     .option("ignoreLeadingWhiteSpace", "false")
     .option("ignoreTrailingWhiteSpace", "false")
     .csv(path))
