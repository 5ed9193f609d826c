"""Approximate nearest neighbours by cosine, with cross-polytope hashing.

A pseudo-rotation (random signs, then a fast Hadamard transform, three times)
turns a unit vector, and its nearest signed axis is its hash.  Two or more hashes
joined give its cell in a table, and several tables use different rotations.  A query probes
the cells that its vector lies closest to in each table, and the candidates found are
ranked by their exact cosine.  The larger the table of vectors, the nearer are the nearest ones, so
the share of cells that must be probed falls.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window as W

from pulsekit.llm.common import Scratch, arrow_schema, map_batches

FOUND = "query long, found long, score double"


def matrix(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    """Vectors of equal length as rows of doubles."""
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return column.flatten().to_numpy(zero_copy_only=False).astype(float).reshape(len(column), -1)


def rotate(vectors: np.ndarray, signs: np.ndarray) -> np.ndarray:
    """Random signs and a fast Hadamard transform for each row of ``signs``; vectors are padded with zeros."""
    out = np.zeros((len(vectors), signs.shape[1]))
    out[:, :vectors.shape[1]] = vectors
    for flips in signs:
        out *= flips
        half = 1
        while half < out.shape[1]:
            pairs = out.reshape(len(out), -1, 2, half)
            out = np.stack((pairs[:, :, 0] + pairs[:, :, 1], pairs[:, :, 0] - pairs[:, :, 1]), 2).reshape(out.shape)
            half *= 2
    return out


def cells(vectors: np.ndarray, rotations: np.ndarray, probes: int) -> np.ndarray:
    """For each vector, the ``probes`` cells nearest to it in a table whose joined hashes use the given rotations."""
    out = []
    for at in range(0, len(vectors), 64 if probes > 1 else 4096):  # as many rows as keep the arrays small
        rows = vectors[at:at + (64 if probes > 1 else 4096)]
        lost, found = np.zeros((len(rows), 1)), np.zeros((len(rows), 1), np.int64)
        for signs in rotations:
            turned = rotate(rows, signs)
            turned = np.concatenate((turned, -turned), 1)
            axes = np.argsort(-turned, axis=1, kind="stable")[:, :probes] if probes > 1 else turned.argmax(1)[:, None]
            gap = turned.max(1)[:, None] - np.take_along_axis(turned, axes, 1)
            lost = (lost[:, :, None] + gap[:, None]).reshape(len(rows), -1)
            found = (found[:, :, None] * turned.shape[1] + axes[:, None]).reshape(len(rows), -1)
            nearest = np.argsort(lost, axis=1, kind="stable")[:, :probes]
            lost, found = np.take_along_axis(lost, nearest, 1), np.take_along_axis(found, nearest, 1)
        out.append(found)
    return np.concatenate(out) if out else np.zeros((0, probes), np.int64)


def plan(vectors: int, width: int, tables: int) -> tuple[int, int]:
    """How many hashes a table joins, and how many of its cells a query probes.

    The share probed falls with the number of vectors, slowly enough to keep the recall. It is made up of
    at least 16 cells, so the hashes joined grow with the table.
    """
    share = min(2.6 * max(vectors, 1) ** -0.3, 1.0) / tables
    joined = 2
    while share * (2 * width) ** joined < 16 and joined < 5:
        joined += 1
    return joined, max(1, round(min(share * (2 * width) ** joined, 2048)))


def best_in_block(queries: np.ndarray, vectors: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Query rows, vector rows and cosines of the ``most`` nearest vectors of each query, and any that tie with the last."""
    scores = queries @ vectors.T / np.linalg.norm(queries, axis=1)[:, None] / np.linalg.norm(vectors, axis=1)
    last = np.partition(scores, -min(most, len(vectors)), axis=1)[:, -min(most, len(vectors))]
    rows, columns = np.nonzero(scores >= last[:, None])
    return rows, columns, scores[rows, columns]


def first_of_each(query: np.ndarray, found: np.ndarray, scores: np.ndarray, most: int) -> np.ndarray:
    """Places of the ``most`` highest scores of each query, ties to the smaller id."""
    order = np.lexsort((found, -scores, query))
    new = np.append(True, np.diff(query[order]) != 0)[:len(order)]
    nth = np.arange(len(order)) - np.maximum.accumulate(np.where(new, np.arange(len(order)), 0))
    return order[nth < most]


def compare(index: DataFrame, queries: DataFrame, most: int, block: int) -> DataFrame:
    """Nearest vectors of each query among those that share a cell with it.

    Both tables have ``cell``, ``first``, ``embedding`` and ``inner``: a cell is made up of inner cells, of which a vector
    lies in one and a query probes those listed. Cells are cut into
    blocks of about ``block`` vectors and as many queries, so a full cell is spread over many tasks.
    """
    full = index.groupBy("cell").agg(F.ceil(F.count("*") / block).alias("parts"))
    asked = queries.groupBy("cell").agg(F.ceil(F.count("*") / block).alias("query_parts"))
    sizes = full.join(asked, "cell")
    deal = lambda n: F.pmod(F.xxhash64("first"), F.col(n))
    spread = lambda n: F.explode(F.sequence(F.lit(0).cast("long"), F.col(n) - 1))
    left = queries.join(sizes, "cell").select("cell", "first", "embedding", "inner", deal("query_parts").alias("q"), spread("parts").alias("v"))
    right = index.join(sizes, "cell").select(
        F.col("cell").alias("in_cell"), F.col("first").alias("found"), F.col("embedding").alias("vector"), F.col("inner")[0].alias("lies_in"),
        spread("query_parts").alias("of_q"), deal("parts").alias("of_v"))
    schema = arrow_schema(FOUND)

    def rank(asked: pa.Table, held: pa.Table) -> pa.Table:
        if not asked.num_rows or not held.num_rows:
            return schema.empty_table()
        query, vectors = matrix(asked["embedding"]), matrix(held["vector"])
        ids, found, inner = asked["first"].to_numpy(), held["found"].to_numpy(), held["lies_in"].to_numpy()
        lists = asked["inner"].combine_chunks()
        probed, who = lists.flatten().to_numpy(), pc.list_parent_indices(lists).to_numpy()
        by_cell, by_probe = np.argsort(inner, kind="stable"), np.argsort(probed, kind="stable")
        here, starts = np.unique(inner[by_cell], return_index=True)
        lows, highs = (np.searchsorted(probed[by_probe], here, side) for side in ("left", "right"))
        out = [(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))]
        for members, low, high in zip(np.split(by_cell, starts[1:]), lows, highs):
            for at in range(low, high, 256):
                some = who[by_probe[at:min(at + 256, high)]]
                rows, columns, scores = best_in_block(query[some], vectors[members], most)
                out.append((ids[some[rows]], found[members[columns]], scores))
        columns = [np.concatenate(c) for c in zip(*out)]
        best = first_of_each(*columns, most)
        return pa.table([c[best] for c in columns], schema=schema)

    return left.groupBy("cell", "q", "v").cogroup(right.groupBy("in_cell", "of_q", "of_v")).applyInArrow(rank, FOUND)


def search(vectors: DataFrame, is_query: str, k: int = 5, tables: int = 10, block: int = 20_000,
           seed: int = 7) -> DataFrame:
    """The ``k`` nearest other vectors of each query: ``query_id``, ``rank`` from 1, ``vec_id``, ``score``.

    ``vectors`` has ``vec_id`` and ``embedding``; all embeddings have one length.
    ``is_query`` is an SQL condition on ``vec_id``. ``score`` is the cosine in
    double precision; ties go to the smaller ``vec_id``. Vectors that are null,
    zero or hold null or non-finite components take no part. Equal vectors are
    indexed once, with their ``k + 1`` smallest ids, since no result can hold
    more. A query for which the tables hold too few others is compared with every vector, in blocks.
    """
    scratch = Scratch(vectors.sparkSession)
    fine = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf"))))
    rows = vectors.select(F.col("vec_id").cast("long"), "embedding").filter(fine & F.exists("embedding", lambda x: x != 0))
    nth = F.row_number().over(W.partitionBy("embedding").orderBy("vec_id"))
    distinct = (rows.withColumn("nth", nth).filter(F.col("nth") <= k + 1)
                .groupBy("embedding").agg(F.array_sort(F.collect_list("vec_id")).alias("ids")))
    distinct = scratch.save(distinct.withColumn("first", F.col("ids")[0]), "distinct-vectors")
    asked = rows.filter(is_query).join(distinct.select("embedding", "first"), "embedding")
    asked = scratch.save(asked.select("vec_id", "first"), "queries")
    queries = distinct.join(asked.select("first").distinct(), "first").select("first", "embedding")

    count, length = distinct.agg(F.count("*"), F.max(F.size("embedding"))).first()
    width = 1 << ((length or 1) - 1).bit_length()
    joined, probes = plan(count, width, tables)
    rotations = np.random.default_rng(seed).choice([-1.0, 1.0], (tables, joined, 3, width))

    def hashed(table: DataFrame, probes: int) -> DataFrame:
        """A row for each vector, table and nearest axis of the first hash, with the cells of the other hashes."""
        def make(batch):
            vectors, inside = matrix(batch["embedding"]), (2 * width) ** (joined - 1)
            outer, rows, inner = [], [], []
            for k, signs in enumerate(rotations):
                found = cells(vectors, signs, probes)
                row = np.repeat(np.arange(len(found)), found.shape[1])
                place = row * 2 * width + found.ravel() // inside
                order = np.argsort(place, kind="stable")
                places, starts = np.unique(place[order], return_index=True)
                outer.append(places % (2 * width) + k * 2 * width)
                rows.append(places // (2 * width))
                inner += np.split(found.ravel()[order] % inside, starts[1:]) if len(places) else []
            row = pa.array(np.concatenate(rows))
            return np.concatenate(outer), batch["first"].take(row), batch["embedding"].take(row), inner

        return map_batches(table.select("first", "embedding"), make, f"cell int, first long, embedding {kind}, inner array<long>")

    kind = vectors.schema["embedding"].dataType.simpleString()
    found = scratch.save(compare(hashed(distinct, 1), hashed(queries, probes), k + 1, block).distinct(), "found")
    held = found.join(distinct.select(F.col("first").alias("found"), F.size("ids").alias("n")), "found")
    enough = held.groupBy("query").agg(F.sum("n").alias("n")).filter(F.col("n") > k)
    lacking = queries.join(enough, queries["first"] == enough["query"], "left_anti")
    one = {"cell": F.lit(0), "inner": F.array(F.lit(0).cast("long"))}
    rest = compare(distinct.select("first", "embedding").withColumns(one), lacking.withColumns(one), k + 1, block)

    best = W.partitionBy("query").orderBy(F.desc("score"), "found")
    near = found.unionByName(rest).groupBy("query", "found").agg(F.max("score").alias("score"))
    near = near.withColumn("nth", F.row_number().over(best)).filter(F.col("nth") <= k + 1)
    near = near.join(distinct.select(F.col("first").alias("found"), "ids"), "found")
    lists = near.groupBy("query").agg(F.collect_list(F.struct("score", "ids")).alias("near"))  # at most k + 1 entries
    others = F.flatten(F.transform("near", lambda n: F.transform(n["ids"], lambda i: F.struct(
        (-n["score"]).alias("away"), i.alias("vec_id"), n["score"].alias("score")))))
    ranked = asked.join(lists, asked["first"] == lists["query"]).select(
        F.col("vec_id").alias("query_id"),
        F.posexplode(F.slice(F.array_sort(F.filter(others, lambda o: o["vec_id"] != F.col("vec_id"))), 1, k)).alias("at", "other"))
    return ranked.select("query_id", (F.col("at") + 1).cast("int").alias("rank"), "other.vec_id", "other.score")
