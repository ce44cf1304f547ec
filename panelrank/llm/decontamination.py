"""Search for benchmark passages in documents by winnowed fingerprints.

Every window of ten words holds five runs of six words.  Its fingerprint is the smallest
hash of the five.  Neighbouring windows mostly share their smallest run, and only the first
of them is kept, so a document has few fingerprints; yet any window that it shares with a
benchmark item has the same one in both.  Where a fingerprint is found, all windows that it
stands for are compared as a whole.  Texts are read where they lie and never shuffled.

Everything runs as DataFrame operations.
"""

from __future__ import annotations

import string
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from panelrank.llm.expressions import BROADCAST_ROWS, sendable, upto
from panelrank.session import materialize

WINDOW, RUN = 10, 6


def word_list(text: Column) -> Column:
    """The words of a text, A-Z lower-cased: runs of digits, letters and non-ASCII characters."""
    # lower() is much quicker, and the same for texts of one byte per character.
    plain = F.when(F.octet_length(text) == F.length(text), F.lower(text)).otherwise(F.translate(text, string.ascii_uppercase, string.ascii_lowercase))
    return F.coalesce(F.array_remove(F.split(plain, r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"), ""), F.array().cast("array<string>"))


def _run(start: Column, length: int) -> list[Column]:
    """The word codes of ``length`` words from ``start`` on."""
    return [F.get("codes", start + k) for k in range(length)]


def _windows(rows: DataFrame, length: int, chosen: bool = False) -> DataFrame:
    """``rows`` (codes and others) with ``start`` and ``print`` of each window of ``length`` words.

    With ``chosen``, ``print`` is 0 for windows whose smallest run is the one of the window before.
    """
    start = F.col("start")
    each = rows.withColumn("start", F.explode(upto(F.size("codes") - length + 1)))
    if length < WINDOW:
        return each.withColumn("print", F.xxhash64(F.lit(length), *_run(start, length)))
    runs = [F.xxhash64(F.lit(length), *_run(start + i, RUN)) for i in range(-1, length - RUN + 1)]
    shared = F.least(*runs[1:-1])  # the runs that the window before has as well
    smallest = F.least(shared, runs[-1])
    if chosen:  # no filter, for which Spark would compute the hashes twice
        smallest = F.when((runs[0] < shared) | (runs[-1] <= shared) | (start == 0), smallest).otherwise(F.lit(0))
    return each.withColumn("print", smallest)


def _passage(length: int) -> Column:
    """A 128-bit code of the words of the window at ``start``."""
    return F.struct(*[F.xxhash64(F.lit(seed), *_run(F.col("start"), length)).alias(f"h{seed}") for seed in (1, 2)])


def _extended(found: DataFrame, length: int) -> DataFrame:
    """``found`` with a row for each window that its smallest run can stand for."""
    if length < WINDOW:
        return found
    later = found.withColumn("start", F.explode(F.transform(upto(F.lit(length - RUN + 1)), lambda i: F.col("start") + i)))
    return later.where(F.col("start") + length <= F.size("codes"))


def find_benchmark_passages(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Mark the words of ``docs`` (doc_id, text) that belong to passages of ``benchmark`` (item_id, text).

    A passage is any ten consecutive words of an item, or all words of a shorter one.

    Returns one row per row of ``docs``: ``doc_id``, ``text_hash`` (xxhash64 of the text),
    ``n_words``, ``n_hit`` (words inside a passage), ``items`` (sorted ids, as text, of the
    items found) and ``contaminated``.  A null or empty text has no words, and an item
    without words is never found.  Passages of an item without an id count as well, but
    ``items`` can't name it.
    """
    codes = F.transform(word_list(F.col("text")), lambda w: F.xxhash64(w)).alias("codes")
    size = F.least(F.size("codes"), F.lit(WINDOW))
    items = benchmark.select(F.col("item_id").cast("string").alias("item_id"), codes).withColumn("size", size)
    items = materialize(items.where("size > 0"), "benchmark_words")
    lengths = sorted(r[0] for r in items.select("size").distinct().collect())
    texts = docs.select("doc_id", F.xxhash64("text").alias("text_hash"), codes)

    hits = []
    for length in lengths:
        passages = _windows(items.where(F.col("size") == length), length).select("item_id", "print", _passage(length).alias("passage"))
        passages = materialize(passages.distinct(), "passages")
        prints = passages.select("print").distinct()
        marked = _windows(texts, length, chosen=True)
        if prints.count() <= BROADCAST_ROWS:
            found = _extended(marked.join(F.broadcast(prints), "print"), length).select("doc_id", "text_hash", "start", _passage(length).alias("passage"))
        else:  # too many to send around: the windows go to them, but not the texts
            found = _extended(marked.where("print <> 0"), length).select("doc_id", "text_hash", "start", _passage(length).alias("passage"))
        found = found.join(passages.select("item_id", "passage"), "passage").select("doc_id", "text_hash", "item_id", "start")
        hits.append(found.withColumn("length", F.lit(length)).distinct())
    if not hits:
        hits = [texts.select("doc_id", "text_hash", *[F.lit(None).cast(t).alias(c) for c, t in (("item_id", "string"), ("start", "int"), ("length", "int"))]).limit(0)]
    places = F.collect_set(F.struct("start", "length"))
    covered = F.array_distinct(F.flatten(F.transform(places, lambda x: F.sequence(x["start"], x["start"] + x["length"] - 1))))
    hits = reduce(DataFrame.unionByName, hits).groupBy(F.col("doc_id").alias("_id"), F.col("text_hash").alias("_hash")).agg(
        F.size(covered).cast("long").alias("n_hit"), F.array_sort(F.collect_set("item_id")).alias("items")
    )
    hits = sendable(materialize(hits, "benchmark_hits"))
    every = docs.select("doc_id", F.xxhash64("text").alias("text_hash"), F.size(word_list(F.col("text"))).cast("long").alias("n_words"))
    return every.join(hits, F.col("doc_id").eqNullSafe(F.col("_id")) & (F.col("text_hash") == F.col("_hash")), "left").select(
        "doc_id",
        "text_hash",
        "n_words",
        F.coalesce("n_hit", F.lit(0)).alias("n_hit"),
        F.coalesce("items", F.array().cast("array<string>")).alias("items"),
        F.col("n_hit").isNotNull().alias("contaminated"),
    )


def document_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark passages in every stored document, with a digest of the items found."""
    docs, benchmark = (spark.read.parquet(f"{folder}/{t}.parquet") for t in ("documents", "benchmark"))
    digest = F.sha2(F.array_join("items", ",").cast("binary"), 256)
    return find_benchmark_passages(docs, benchmark).select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"), digest.alias("items_sha256"), "contaminated"
    )
