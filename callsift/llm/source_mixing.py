"""Mix documents so that each source contributes a target number of words.

Entropy balancing finds the document rates closest to 1, in relative entropy over words, that meet one
word count per source and keep the corpus's balance between long and short documents.  A rate is the
exponential of its source's multiplier plus a tilt times the document's length score.  In the convex
dual the sources' multipliers follow from the tilt, so Newton steps search for the tilt alone.  Each step
sums over all documents.  Rates are then rounded to whole copies, size by size from the largest, each
size making up for what the one before left over.

No document may exceed MOST_COPIES.  So entropy weighs the more in a source, and it tilts the less, the nearer
its target is to that many copies of it, and the tilt stays between -1 and 1.  Where that does not reach the corpus's balance, the mix
comes as near to it as it can; the sources' targets are met all the same.

Defined cases: a null text has no words; a document without words is never taken; null is a source
of its own, after all others; equal rows are taken alike but for rounding.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from callsift.llm import frames

NEWTON_STEPS = 40
MOST_COPIES = 2
WEIGHTS = (5, 2, 1)
_BINS = 256
_RUN = 256


def word_count(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit("[^\\x20\\x09-\\x0D]+")), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS, share: float = 1.5) -> DataFrame:
    """(slot, source, source_size, target) for sizes (source, size).

    Sources in code point order get the weights in turn, and share `share` times all words by
    weight.  None gets more than MOST_COPIES times its words; the rest is shared again.  So targets are
    level * weight up to that limit, and the level is where they use up the total."""
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    ordered = totals.withColumn("slot", F.row_number().over(Window.partitionBy(F.lit(0)).orderBy(F.asc_nulls_last("source"))))
    cycle = F.array(*map(F.lit, weights))
    most = F.col("source_size") * MOST_COPIES
    rows = ordered.withColumns({"weight": F.element_at(cycle, (F.col("slot") - 1) % len(weights) + 1), "most": most})
    everything = Window.partitionBy(F.lit(0))
    filling = everything.orderBy(F.col("most") / F.col("weight"), "slot")
    before = filling.rowsBetween(Window.unboundedPreceding, -1)
    after = filling.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    left = F.sum("source_size").over(everything) * share - F.coalesce(F.sum("most").over(before), F.lit(0))
    rows = rows.withColumn("level", left / F.sum("weight").over(after))
    fits = F.when(F.col("level") <= F.col("most") / F.col("weight"), F.struct("slot", "level"))
    rows = rows.withColumn("level", F.min_by(fits["level"], F.when(fits.isNotNull(), F.col("most") / F.col("weight"))).over(everything))
    target = F.least(F.col("most").cast("double"), F.coalesce(F.col("level") * F.col("weight"), F.col("most").cast("double")))
    return rows.select("slot", "source", "source_size", target.alias("target"))


def length_score(size: Column) -> Column:
    """Where a document's length lies between 1 word (-1) and a million or more (1), by its logarithm."""
    return F.least(F.log10(size) / 3 - 1, F.lit(1.0))


def balanced_rates(groups: DataFrame, sources: DataFrame) -> DataFrame:
    """Add a `rate` to groups (slot, size, docs) of documents, for sources (slot, source_size, target)."""
    share = F.col("target") / F.col("source_size")
    reach = F.when(share > 0, F.least(F.lit(1.0), F.greatest(F.lit(0.0), F.log(MOST_COPIES / share) / 2)))
    wanted = sources.where("source_size > 0").select("slot", "source_size", "target", F.coalesce(reach, F.lit(0.0)).alias("reach"))
    scored = groups.join(wanted, "slot").withColumns({"words": F.col("size") * F.col("docs"), "score": length_score(F.col("size"))})
    scored = frames.staged(scored, "scored")

    def tilted(tilt: float) -> DataFrame:
        """Per source, the words and their first moments under the tilt; decimals add up alike in any order."""
        weight, pull = F.col("words") * F.exp(tilt * F.col("reach") * F.col("score")), F.col("score") * F.col("reach")
        parts = {"w": weight, "f": weight * F.col("score"), "p": weight * pull, "fp": weight * F.col("score") * pull, "f0": F.col("words") * F.col("score")}
        sums = (F.sum(part.cast("decimal(28,6)")).cast("double").alias(name) for name, part in parts.items())
        return scored.groupBy("slot", "source_size", "target", "reach").agg(*sums)

    def total(part: Column) -> Column:
        return F.sum(part.cast("decimal(28,6)")).cast("double")

    tilt, mean = 0.0, F.col("f") / F.col("w")
    for _ in range(NEWTON_STEPS):
        slope = F.col("target") * (F.col("fp") / F.col("w") - mean * F.col("p") / F.col("w"))
        now = tilted(tilt).agg(
            total(F.col("target") * mean).alias("score"), total(slope).alias("slope"), total(F.col("target")).alias("target"),
            total(F.col("f0")).alias("corpus_score"), total(F.col("source_size")).alias("words"),
        ).first()
        if not now.slope or now.slope <= 0:
            break
        moved = min(1.0, max(-1.0, round(tilt + (now.target * now.corpus_score / now.words - now.score) / now.slope, 9)))
        tilt, before = moved, tilt
        if abs(tilt - before) < 1e-7:
            break
    level = tilted(tilt).select("slot", (F.col("target") / F.col("w")).alias("level"))
    rate = F.col("level") * F.exp(tilt * F.col("reach") * F.col("score"))
    return scored.join(frames.small_side(level), "slot").select("slot", "size", "docs", rate.alias("rate"))


def size_copies(groups: DataFrame) -> DataFrame:
    """Copies to take of all documents of each (slot, size), for groups (slot, size, docs, rate).

    A source has as many groups as its documents have different lengths.  They are taken in runs, because
    adding to an array copies it."""
    entry = F.struct("size", "docs", "rate")
    run = "array<struct<size:bigint,docs:bigint,copies:bigint>>"
    none, no_runs = F.array().cast(run), F.array().cast(f"array<{run}>")

    def take(state: Column, group: Column) -> Column:
        owed = state["owed"] + group["size"] * group["docs"] * group["rate"]
        whole = F.round(owed / group["size"]).cast("bigint")
        copies = F.greatest(F.lit(0).cast("bigint"), F.least(group["docs"] * MOST_COPIES, whole))
        taken = F.struct(group["size"].alias("size"), group["docs"].alias("docs"), copies.alias("copies"))
        return F.struct((owed - copies * group["size"]).alias("owed"), F.concat(state["out"], F.array(taken)).alias("out"))

    def take_run(state: Column, first: Column) -> Column:
        begin = F.struct(state["owed"].alias("owed"), none.alias("out"))
        done = F.aggregate(F.slice("sizes", first, _RUN), begin, take)
        return F.aggregate(
            F.array(done), state, lambda before, one: F.struct(one["owed"].alias("owed"), F.concat(before["out"], F.array(one["out"])).alias("out"))
        )

    sizes = groups.groupBy("slot").agg(F.sort_array(F.collect_list(entry), asc=False).alias("sizes"))
    firsts = F.sequence(F.lit(1), F.size("sizes"), F.lit(_RUN))
    taken = F.aggregate(firsts, F.struct(F.lit(0.0).alias("owed"), no_runs.alias("out")), take_run)
    return sizes.select("slot", F.flatten(taken["out"]).alias("out")).select("slot", F.inline("out"))


def document_copies(docs: DataFrame, weights: tuple[int, ...] = WEIGHTS, share: float = 1.5) -> DataFrame:
    """(doc_id, size, source_size, target, copies) for every row of docs (doc_id, source, text)."""
    sizes = frames.staged(docs.select("doc_id", "source", word_count(F.col("text")).alias("size")), "sizes")
    sources = frames.staged(source_targets(sizes, weights, share), "sources")
    spread = F.xxhash64("doc_id")
    placed = (
        sizes.join(frames.small_side(sources), sizes.source.eqNullSafe(sources.source))
        .select("doc_id", "size", "slot", "source_size", "target")
        .withColumns({"order": spread, "bin": F.pmod(spread, F.lit(_BINS))})
    )
    placed = frames.staged(placed, "placed")
    # Copies of a size go to bins of documents first, so that a common size is not ranked in one task.
    bins = placed.where("size > 0").groupBy("slot", "size", "bin").agg(F.count(F.lit(1)).alias("bin_docs"))
    groups = bins.groupBy("slot", "size").agg(F.sum("bin_docs").alias("docs"))
    copies = size_copies(balanced_rates(groups, sources))
    running = F.sum("bin_docs").over(Window.partitionBy("slot", "size").orderBy("bin"))
    extra = F.col("copies") % F.col("docs")
    upto = [F.floor(extra * n / F.col("docs")) for n in (F.col("upto"), F.col("upto") - F.col("bin_docs"))]
    shares = (
        bins.withColumn("upto", running)
        .join(copies, ["slot", "size"])
        .select("slot", "size", "bin", F.floor(F.col("copies") / F.col("docs")).alias("each"), (upto[0] - upto[1]).alias("extra"))
    )
    place = F.row_number().over(Window.partitionBy("slot", "size", "bin").orderBy("order", "doc_id"))
    taken = F.coalesce(F.col("each") + (F.col("place") <= F.col("extra")).cast("long"), F.lit(0)).cast("long")
    ranked = placed.withColumn("place", place).join(shares, ["slot", "size", "bin"], "left")
    return ranked.select("doc_id", "size", "source_size", "target", taken.alias("copies"))


def mix_documents(spark: SparkSession, root: str) -> DataFrame:
    """How many words the mix takes of every document, beside its source's words and target."""
    mixed = document_copies(frames.documents(spark, root))
    return mixed.withColumn("taken", F.col("copies") * F.col("size"))
