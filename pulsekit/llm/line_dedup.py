"""Removal of repeated passages, found with a suffix array over the lines of all documents.

Lines become numbers, and every line starts a suffix of its document.  Prefix
doubling ranks the suffixes by their first line, then by two lines, four and so
on: the rank by 2k lines orders pairs of the rank by k lines here and k lines
further on.  Suffixes of equal rank are an interval of the suffix array whose common prefix
is at least that long, and two overlapping ranks tell whether any other length
agrees too.  So every stretch of just enough words is looked up among all others;
the stretches that recur cover the maximal repeated runs, and every copy but the first is deleted.

Only lines that occur twice can be part of a repeated run, and only unbroken
stretches of them with enough words are ranked.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pulsekit.llm.common import WORD, Scratch, map_batches

#: Rows are told apart by id and text, so that a repeated id does no harm.
KEY = ["doc_id", "print"]


def passages(places: np.ndarray, words: np.ndarray, least: int) -> list[tuple[int, int, list[tuple[int, int]]]]:
    """Unbroken stretches of lines with the shortest passages of ``least`` words in them.

    ``places`` are the lines' numbers, ascending. Returns the first and last
    index of each stretch and its passages (start in the stretch, lines): the
    shortest one that starts, and the shortest that ends, at each line.
    """
    out = []
    for lines in np.split(np.arange(len(places)), np.flatnonzero(np.diff(places) != 1) + 1):
        upto = np.concatenate(([0], np.cumsum(words[lines])))
        if upto[-1] < least:
            continue
        ends = np.searchsorted(upto, upto[:-1] + least)  # of the shortest passage from each line
        starts = np.searchsorted(upto, upto[1:] - least, "right") - 1  # of the shortest up to each line
        found = {(k, int(e) - k) for k, e in enumerate(ends.tolist()) if e < len(upto)}
        found |= {(s, k + 1 - s) for k, s in enumerate(starts.tolist()) if s >= 0}
        out.append((int(lines[0]), int(lines[-1]), sorted(found)))
    return out


def stretches(lines: DataFrame, least_words: int) -> DataFrame:
    """Unbroken stretches of repeated lines that hold enough words, one row each, with their passages."""
    shared = lines.groupBy("line").agg(F.count("*").alias("n")).filter("n > 1").select("line")
    held = lines.join(shared, "line").groupBy(*KEY).agg(F.collect_list(F.struct("nth", "at", "line", "words")).alias("lines"))

    def make(batch):
        out = [[] for _ in range(6)]
        for doc, text, rows in zip(*(batch[c].to_pylist() for c in (*KEY, "lines"))):
            rows = sorted({(r["nth"], r["at"], r["line"], r["words"]) for r in rows})
            nth, at, line, words = map(np.array, zip(*rows))
            for first, last, found in passages(nth, words, least_words):
                part = slice(first, last + 1)
                for column, value in zip(out, (doc, text, int(nth[first]), at[part], line[part], [
                        {"start": s, "size": n} for s, n in found])):
                    column.append(value)
        return out

    return map_batches(held.filter(F.aggregate("lines", F.lit(0).cast("long"), lambda s, x: s + x["words"]) >= least_words), make,
                       "doc_id long, print long, first int, at array<int>, rank array<long>, "
                       "passages array<struct<start int, size int>>")


def doubled(ranks: DataFrame, step: int, scratch: Scratch) -> DataFrame:
    """Ranks by twice as many lines: ``place`` and array ``rank``, for stretches longer than ``step``."""
    size = F.size("rank") - step
    pairs = ranks.filter(size > 0).select("place", F.posexplode(F.arrays_zip(
        F.slice("rank", 1, size).alias("a"), F.slice("rank", step + 1, size).alias("b"))).alias("nth", "pair"))
    pairs = scratch.save(pairs.select("place", "nth", "pair.a", "pair.b"), "suffix-pairs")
    order = (pairs.select("a", "b").distinct().repartitionByRange("a", "b").sortWithinPartitions("a", "b")
             .withColumn("rank", F.monotonically_increasing_id()))
    named = pairs.join(scratch.save(order, "suffix-order"), ["a", "b"])
    return named.groupBy("place").agg(F.array_sort(F.collect_list(F.struct("nth", "rank"))).getField("rank").alias("rank"))


def repeated_runs(docs: DataFrame, least_words: int) -> DataFrame:
    """Line ranges ``runs`` (``from``, ``to``) to delete, for the documents that have any, by ``KEY``."""
    scratch = Scratch(docs.sparkSession)
    split = F.transform(F.split("text", "\n"), lambda x, k: F.struct(
        k.alias("at"), F.xxhash64(x).alias("line"), F.regexp_count(x, F.lit(WORD)).alias("words")))
    lines = docs.select(F.col("doc_id").cast("long"), F.xxhash64("text").alias("print"),
                        F.posexplode(F.filter(split, lambda x: x["words"] > 0)).alias("nth", "l"))
    found = stretches(scratch.save(lines.select(*KEY, "nth", "l.*"), "lines"), least_words)
    found = scratch.save(found.withColumn("place", F.struct(*KEY, "first")), "repeated-stretches")

    longest = found.agg(F.max(F.array_max("passages.size"))).first()[0] or 1
    levels, ranks, step = found.withColumn("levels", F.array("rank")).drop("rank"), found.select("place", "rank"), 1
    while 2 * step <= longest:
        ranks = scratch.save(doubled(ranks, step, scratch), "suffix-ranks")
        levels = levels.join(ranks, "place", "left").withColumn("levels", F.concat("levels", F.array("rank"))).drop("rank")
        step *= 2

    passage = F.col("passage")
    level = F.floor(F.log2(passage["size"])).cast("int")
    looked_up = levels.select(*KEY, "first", "at", "levels", F.explode("passages").alias("passage")).select(
        *KEY, (F.col("first") + passage["start"]).alias("nth"), passage["size"].alias("size"),
        F.col("levels")[level][passage["start"]].alias("a"),
        F.col("levels")[level][passage["start"] + passage["size"] - F.pow(F.lit(2), level).cast("int")].alias("b"),
        F.struct(F.col("at")[passage["start"]].alias("from"),
                 F.col("at")[passage["start"] + passage["size"] - 1].alias("to")).alias("run"))
    looked_up = scratch.save(looked_up, "passages")
    place = F.struct(*KEY, "nth")
    first = looked_up.groupBy("size", "a", "b").agg(F.min(place).alias("original"), F.count("*").alias("n")).filter("n > 1")
    copies = looked_up.join(first, ["size", "a", "b"]).filter(place > F.col("original"))
    return copies.groupBy(*KEY).agg(F.collect_set("run").alias("runs"))


def remove_repeated_runs(docs: DataFrame, least_words: int = 50) -> DataFrame:
    """``docs`` without the later copies of line runs that hold at least ``least_words`` words.

    The first copy, by ``doc_id`` and place, stays. Runs match line by line;
    blank lines do not count and go with the run around them. Copies within one
    document go too. Adds ``removed_lines``; other columns stay as they are.
    Null texts stay null; a text whose every line was copied becomes empty.
    Equal rows are treated as one document, so all of them keep the same lines.
    """
    runs = Scratch(docs.sparkSession).save(repeated_runs(docs, least_words), "repeated-runs").select(
        F.col("doc_id").alias("_doc"), F.col("print").alias("_print"), F.col("runs").alias("_runs"))
    # The list of runs grows with the corpus, so it is never broadcast.
    joined = docs.join(runs.hint("merge"), (docs["doc_id"] == F.col("_doc")) & (F.xxhash64(docs["text"]) == F.col("_print")), "left")
    lines = F.split("text", "\n")
    kept = F.filter(lines, lambda x, k: ~F.exists("_runs", lambda r: k.between(r["from"], r["to"])))
    changed = F.col("_runs").isNotNull()
    return joined.select(
        *[F.when(changed, F.array_join(kept, "\n")).otherwise(F.col("text")).alias("text") if c == "text" else docs[c]
          for c in docs.columns],
        F.when(changed, F.size(lines) - F.size(kept)).otherwise(0).alias("removed_lines"))
