"""Helpers shared by the corpus operators: table reads, scratch tables, Arrow text access."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

import pulsekit.llm
from pulsekit.session import fresh_path

# Functions of this subpackage travel to the executors with each task, so the
# package need not be installed there.
cloudpickle.register_pickle_by_value(pulsekit.llm)

#: A word is a run of characters other than the ASCII space, tab, line feed,
#: vertical tab, form feed and carriage return; ``bytes.split()`` splits alike.
WORD = r"[^\x20\x09-\x0D]+"


def read(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def word_count(text) -> F.Column:
    """Words of a text column; 0 for null."""
    return F.coalesce(F.regexp_count(F.col(text), F.lit(WORD)), F.lit(0)).cast("long")


class Scratch:
    """Tables written to the shared folder to cut lineage between steps.

    A lost executor only costs the running step, because earlier steps are
    reread from the shared folder.  ``drop`` removes a table this object wrote.
    """

    def __init__(self, spark: SparkSession):
        self.spark = spark
        self.paths: dict[int, str] = {}

    def save(self, df: DataFrame, name: str) -> DataFrame:
        path = fresh_path(self.spark, name)
        df.write.parquet(path)
        table = self.spark.read.schema(df.schema).parquet(path)
        self.paths[id(table)] = path
        return table

    def drop(self, table: DataFrame) -> None:
        path = self.spark._jvm.org.apache.hadoop.fs.Path(self.paths.pop(id(table)))
        path.getFileSystem(self.spark._jsc.hadoopConfiguration()).delete(path, True)


def utf8(column: pa.Array) -> list[bytes | None]:
    """The UTF-8 bytes of each string in an Arrow column."""
    kind = pa.large_binary() if pa.types.is_large_string(column.type) else pa.binary()
    return column.cast(kind).to_pylist()


def map_batches(df: DataFrame, make: Callable[[pa.RecordBatch], dict | list], schema: str) -> DataFrame:
    """Apply ``make`` to Arrow batches; it returns the columns of ``schema`` in order."""
    arrow = arrow_schema(schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                columns = [pa.array(c, f.type) for c, f in zip(make(batch), arrow, strict=True)]
                yield pa.RecordBatch.from_arrays(columns, schema=arrow)

    return df.mapInArrow(run, schema)


def arrow_schema(schema: str) -> pa.Schema:
    """Arrow types of a column list such as ``"a long, b string"``."""
    return to_arrow_schema(StructType.fromDDL(schema))


def whole_vectors(vectors: DataFrame, scale: int, offset: int = 0) -> DataFrame:
    """The rows of ``vectors`` with ``x``, its ``embedding`` on a grid: floor(scale * component) + offset.

    Rows whose embedding is null or holds a null or non-finite component are left out.
    """
    finite = F.forall("embedding", lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < F.lit(float("inf"))))
    grid = F.transform("embedding", lambda c: F.floor(c.cast("double") * scale) + F.lit(offset).cast("long"))
    return vectors.filter(finite).withColumn("x", grid).drop("embedding")


def integer_rows(column: pa.Array) -> np.ndarray:
    """Integer vectors of equal length as the rows of a matrix."""
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def total(vectors: DataFrame, make: Callable[[np.ndarray], np.ndarray], kind: str = "long") -> np.ndarray:
    """Sum of the arrays that ``make`` gives for the matrices of ``x``; empty without rows.

    Each task sends one array. Whole numbers (``long``) are summed exactly and come as Python integers.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = [make(integer_rows(batch["x"])) for batch in batches if batch.num_rows]
        if parts:
            part = np.sum(parts, axis=0).ravel()
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(part.size)), pa.array(part)], ["at", "part"])

    parts = vectors.select("x").mapInArrow(run, f"at long, part {kind}")
    if kind == "long":
        parts = parts.withColumn("part", F.col("part").cast("decimal(38, 0)"))
    sums = parts.groupBy("at").agg(F.sum("part").alias("part")).orderBy("at").collect()
    return np.array([int(r.part) if kind == "long" else r.part for r in sums], object if kind == "long" else float)
