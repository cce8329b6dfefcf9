"""Audit how document filters interact: what each removes alone, together and in every order.

Each document fails some subset of the filters, so documents of a part collapse into at most
2**filters cells with counts.  A Gray-code walk then visits every subset of active filters by
switching one filter at a time.  Each cell counts the active filters that it fails; where that
count leaves or reaches zero, the running survivors change by the cell's counts.  The survivors of
all subsets are kept, and each step of each filter order is the difference of two of them.

Defined cases: a null text counts as empty; a null language is the part with an empty name; a
document is good or toxic if any of its label rows says so; rows with a null id are never copies of
another; repeated rows of one id all count, and none is a copy of the others.
"""

from __future__ import annotations

from functools import reduce
from itertools import permutations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from callsift.llm import frames

MEASURES = ("documents", "good", "toxic")
_REPORT = (
    "part string, filter_order string, step int, kept long, removed long, redundant long, "
    "unique_fails long, good_lost long, toxic_lost long, shapley long"
)


def text_failures(text: Column) -> dict[str, Column]:
    """The filters that look at one text alone, as conditions under which it fails."""
    words = F.array_remove(F.split(text, "[ \\t-\\r]+"), "")
    capitals = F.char_length(F.regexp_replace(text, "[^A-Z]+", ""))
    return {
        "A": F.size(words) < 200,
        "B": F.size(F.array_distinct(words)) * 100 < F.size(words) * 50,
        "C": capitals * 100 > F.char_length(text) * 3,
        "D": text.rlike("[#$%&*|]"),
    }


def failure_bits(failures: dict[str, Column]) -> Column:
    """One number per row with bit i set where the i-th filter fails."""
    return reduce(Column.__add__, (failed.cast("int") * (1 << i) for i, failed in enumerate(failures.values())))


def with_copy_failures(rows: DataFrame, bit: int) -> DataFrame:
    """Cells (part, mask, good, toxic, documents) of rows (digest, doc_id, part, mask, good, toxic),
    where a row whose digest occurs under a smaller doc_id fails filter number `bit` as well.

    Rows of equal texts collapse to one per part and labels before they meet, however many there are."""
    kind = ["digest", "part", "mask", "good", "toxic"]
    by_id = rows.groupBy("doc_id", *kind).agg(F.count("*").alias("n"))
    first = F.min(F.when(F.col("doc_id").isNotNull(), F.struct("doc_id", "n"))).alias("first")
    nameless = F.sum(F.when(F.col("doc_id").isNull(), F.col("n")).otherwise(0)).alias("nameless")
    groups = by_id.groupBy(*kind).agg(F.sum("n").alias("n"), first, nameless)
    least = F.min("first.doc_id").over(Window.partitionBy("digest"))
    stays = F.col("nameless") + F.when(F.col("first.doc_id") == least, F.col("first.n")).otherwise(0)
    groups = groups.withColumn("stays", stays)
    sides = F.array(
        F.struct(F.col("mask"), F.col("stays").alias("documents")),
        F.struct((F.col("mask") + (1 << bit)).alias("mask"), (F.col("n") - F.col("stays")).alias("documents")),
    )
    split = groups.select("part", "good", "toxic", F.explode(sides).alias("side")).select("part", "good", "toxic", "side.*")
    return split.groupBy("part", "mask", "good", "toxic").agg(F.sum("documents").alias("documents"))


def subset_survivors(masks: np.ndarray, counts: np.ndarray, filters: int) -> np.ndarray:
    """Sums of the counts (cells x measures) of cells that fail no active filter, for every subset.

    Row s of the result belongs to the subset whose filters are the bits of s."""
    survivors = np.zeros((1 << filters, counts.shape[1]), np.int64)
    running = counts.sum(axis=0)
    survivors[0] = running
    failing = np.zeros(len(masks), np.int64)
    subset = 0
    for visit in range(1, 1 << filters):
        switched = visit & -visit
        subset ^= switched
        touched = (masks & switched) != 0
        if subset & switched:
            running = running - counts[touched & (failing == 0)].sum(axis=0)
            failing[touched] += 1
        else:
            failing[touched] -= 1
            running = running + counts[touched & (failing == 0)].sum(axis=0)
        survivors[subset] = running
    return survivors


def order_steps(part: str, survivors: np.ndarray, names: str) -> pd.DataFrame:
    """One row per filter order and step, as differences of the survivors of two subsets."""
    everything = len(survivors) - 1
    rows = []
    for order in permutations(range(len(names))):
        active = 0
        for step, chosen in enumerate(order, 1):
            after = active | 1 << chosen
            removed = survivors[active] - survivors[after]
            fails = survivors[0][0] - survivors[1 << chosen][0]
            alone = survivors[everything ^ 1 << chosen][0] - survivors[everything][0]
            rows.append((part, "".join(names[i] for i in order), step, survivors[after][0], removed[0], fails - removed[0], alone, *removed[1:], chosen))
            active = after
    columns = ["part", "filter_order", "step", "kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "filter"]
    table = pd.DataFrame(rows, columns=columns)
    table["shapley"] = table.groupby("filter")["removed"].transform("sum")
    return table.drop(columns="filter")


def interaction_report(cells: DataFrame, names: str) -> DataFrame:
    """Steps of every filter order per part, from cells (part, mask, documents, good, toxic).

    names holds one letter per filter; bit i of a mask says that the i-th one fails."""

    def walk(key: tuple, part: pd.DataFrame) -> pd.DataFrame:
        counts = part[list(MEASURES)].to_numpy(np.int64)
        return order_steps(key[0], subset_survivors(part["mask"].to_numpy(np.int64), counts, len(names)), names)

    return cells.groupBy("part").applyInPandas(walk, _REPORT)


def audit_filters(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The interaction report of the text filters A to D and of E, copies of an earlier document.

    docs has doc_id, text and lang; labels has doc_id, quality and toxic."""
    text = F.coalesce("text", F.lit(""))
    failures = text_failures(text)
    rows = docs.select(
        "doc_id", F.coalesce("lang", F.lit("")).alias("part"), failure_bits(failures).alias("mask"), F.sha2(text, 256).alias("digest")
    )
    marks = labels.groupBy("doc_id").agg(*(F.coalesce(F.max(F.col(c) == 1), F.lit(False)).alias(to) for c, to in (("quality", "good"), ("toxic", "toxic"))))
    marked = rows.join(marks, "doc_id", "left").fillna(False, ["good", "toxic"])
    cells = with_copy_failures(marked, len(failures))
    sums = [F.sum(F.when(F.col(c), F.col("documents")).otherwise(0)).alias(c) for c in ("good", "toxic")]
    return interaction_report(cells.groupBy("part", "mask").agg(F.sum("documents").alias("documents"), *sums), "".join(failures) + "E")


def filter_interactions(spark: SparkSession, root: str) -> DataFrame:
    """How five filters share the removal of documents, per language, filter order and step."""
    return audit_filters(frames.documents(spark, root), frames.read_table(spark, root, "labels"))
