"""I-Match fingerprints: hashes of a text's terms within a band of document frequency.

Terms are the lower-cased runs between white space.  The lexicon holds those in a share of all
documents between two limits; its size is bounded by the terms of an average document divided by the
lower limit, whatever the corpus size.  Each of several random subsets of the lexicon gives one hash
of the sorted distinct terms that a text has in it.  Sparser subsets survive more edits, so texts
are as alike as the share of filled subsets on which they agree.

Defined cases: a null text counts as empty; a text without lexicon terms is hashed as a whole; rows
that repeat an id and its text have one place in the order of documents.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from callsift.llm import frames

#: Share of the lexicon in each random subset, as 1 in so many terms.
SPARSE = tuple(one_in for one_in in (32, 64, 128, 256, 512) for _ in range(6))
BAND = (0.002, 0.1)


def term_hashes(text: Column) -> Column:
    """Distinct term hashes of a text."""
    terms = F.array_distinct(F.split(F.lower(text), "[ \\t-\\r]+"))
    return F.transform(F.filter(terms, lambda t: t != ""), lambda t: F.xxhash64(t))


def lexicon(texts: DataFrame, band: tuple[float, float] = BAND) -> DataFrame:
    """Hashes of the terms whose share of the rows of `texts` lies within the band."""
    total = texts.select(F.count(F.lit(1)).alias("total"))
    counted = texts.select(F.explode(term_hashes(F.col("text"))).alias("term")).groupBy("term").count()
    low, high = (F.col("total") * limit for limit in band)
    return counted.join(F.broadcast(total), F.col("count").between(low, high)).select("term")


def subset_mask(term: Column) -> Column:
    """One bit for each sparse subset that a term belongs to."""
    bits = (F.when(F.pmod(F.xxhash64(term, F.lit(i)), F.lit(n)) == 0, F.lit(1 << i)).otherwise(F.lit(0)) for i, n in enumerate(SPARSE))
    return reduce(Column.bitwiseOR, bits).cast("long")


def _in_subset(number: int) -> Callable[[Column], Column]:
    return lambda t: t["mask"].bitwiseAND(F.lit(1 << number)) != 0


def fingerprint(terms: Column) -> Column:
    """Hashes of the whole lexicon's and each sparse subset's terms, empty where there are none.

    terms is the sorted array of a text's distinct (term, mask)."""
    sparse = F.filter(terms, lambda t: t["mask"] != 0)

    def split(named: Column) -> Column:
        return F.array(*(F.filter(named, _in_subset(i)) for i in range(len(SPARSE))))

    # A one-element array names a value, so that it is computed once.
    subsets = F.concat(F.array(terms), F.transform(F.array(sparse), split)[0])
    hashes = F.transform(subsets, lambda s: F.when(F.size(s) > 0, F.substring(F.lpad(F.hex(F.xxhash64(s)), 16, "0"), 1, 8)))
    return F.array_join(hashes, ".", "")


def likeness(a: Column, b: Column) -> Column:
    """Share of the subsets filled in either fingerprint on which both agree; whole-text hashes
    agree or not."""
    pairs = F.arrays_zip(F.split(a, "[.]").alias("x"), F.split(b, "[.]").alias("y"))
    filled = F.filter(pairs, lambda p: (p["x"] != "") | (p["y"] != ""))
    same = F.filter(filled, lambda p: p["x"].eqNullSafe(p["y"]))
    return F.when(a == b, 1.0).otherwise(F.size(same) / F.greatest(F.size(filled), F.lit(1)))


def next_rows(rows: DataFrame, partitions: int) -> DataFrame:
    """(key, next_key) by descending doc_id and key, the last row followed by the first.

    Rows are numbered into ranges of ids; each range looks ahead on its own, and its last row takes
    the first of the next range from a table with one row per range."""
    order = [F.desc_nulls_last("doc_id"), F.desc("key")]
    ranged = rows.repartitionByRange(partitions, *order).withColumn("range", F.spark_partition_id())
    ranged = frames.staged(ranged, "ranges")
    within = Window.partitionBy("range").orderBy(*order)
    looked = ranged.select("range", "key", F.lead("key").over(within).alias("next"), F.row_number().over(within).alias("place"))
    heads = looked.where("place = 1").select("range", F.col("key").alias("head"))
    ranges = Window.partitionBy(F.lit(0)).orderBy("range")
    first = F.first("head").over(ranges)
    heads = heads.select("range", F.coalesce(F.lead("head").over(ranges), first).alias("after"))
    return looked.join(heads, "range").select("key", F.coalesce("next", "after").alias("next_key"))


def with_next_text(texts: DataFrame) -> DataFrame:
    """Add next_key and `edited`: the last third of the text replaced by as much of the next one."""
    rows = texts.select("doc_id", "key", "n_chars").distinct()
    partitions = int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    order = frames.staged(next_rows(rows.select("doc_id", "key"), partitions), "order")
    third = F.floor(F.col("n_chars") / 3).cast("int")
    before = order.join(rows, "key").select(F.col("next_key").alias("key"), F.col("key").alias("for_key"), third.alias("third"))
    heads = texts.select("key", "text").join(frames.small_side(before), "key")
    heads = heads.select(F.col("for_key").alias("key"), F.expr("substring(text, 1, third)").alias("head")).dropDuplicates(["key"])
    kept = F.substring(F.col("text"), F.lit(1), (F.col("n_chars") - third).cast("int"))
    joined = texts.join(heads, "key").join(frames.small_side(order), "key")
    return joined.select("doc_id", "key", "next_key", "n_chars", "text", F.concat(kept, "head").alias("edited"))


def fingerprint_documents(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprints of every document and of an edited copy, and how alike the two are.

    The copy's last third is taken from the next document, which is compared as well, so the result
    shows how fingerprints tell edited copies from unrelated texts."""
    docs = frames.documents(spark, root).select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    texts = docs.withColumns({"key": F.xxhash64("doc_id", "text"), "n_chars": F.char_length("text").cast("long")})
    words = frames.staged(lexicon(texts), "lexicon")

    def tagged(text: str, side: int) -> Column:
        return F.transform(term_hashes(F.col(text)), lambda t: F.struct(F.lit(side).alias("side"), t.alias("term")))

    none = F.array(F.struct(F.lit(2).alias("side"), F.lit(0).cast("long").alias("term")))
    facts = ["doc_id", "key", "next_key", "n_chars", "text_sha256", "edited_sha256"]
    sha = {f"{c}_sha256": F.sha2(F.col(c), 256) for c in ("text", "edited")}
    both = with_next_text(texts).withColumns(sha)
    terms = both.select(*facts, F.explode(F.concat(none, tagged("text", 0), tagged("edited", 1))).alias("t"))
    known = words.union(spark.range(1).select(F.lit(0).cast("long"))).distinct().withColumn("mask", subset_mask(F.col("term")))
    found = terms.select(*facts, "t.side", "t.term").join(frames.small_side(frames.staged(known, "terms")), "term")
    sides = [F.sort_array(F.collect_set(F.when(F.col("side") == i, F.struct("term", "mask")))) for i in (0, 1)]
    marks = found.groupBy("key").agg(
        *(F.first(c).alias(c) for c in facts if c != "key"), sides[0].alias("terms"), sides[1].alias("edited_terms")
    )
    prints = marks.select(*facts, fingerprint(F.col("terms")).alias("own"), fingerprint(F.col("edited_terms")).alias("other"))
    prints = frames.staged(prints, "subsets")
    whole = [F.when(F.col(c) != "." * len(SPARSE), F.col(c)).otherwise(F.concat(F.lit("="), s)) for c, s in (("own", "text_sha256"), ("other", "edited_sha256"))]
    prints = prints.select(*facts, whole[0].alias("fingerprint"), whole[1].alias("edited_fingerprint"))
    after = prints.select(F.col("key").alias("next_key"), F.col("fingerprint").alias("next_fingerprint"))
    scored = prints.join(after, "next_key").select(
        "key",
        "n_chars",
        "edited_sha256",
        "fingerprint",
        "edited_fingerprint",
        likeness(F.col("fingerprint"), F.col("edited_fingerprint")).alias("near_edited"),
        likeness(F.col("fingerprint"), F.col("next_fingerprint")).alias("near_next"),
    )
    return texts.select("doc_id", "key").join(scored, "key").drop("key")
