"""Join of near-duplicate documents by a MinHash LSH forest and exact n-gram Jaccard similarity.

Each document gets one label per tree: a sequence of MinHash values, packed so that
sorted labels form a prefix trie.  Two documents meet in a tree if their labels share a
prefix.  Prefixes start at full length and are shortened until the share of pairs at the
threshold that meet in some tree reaches the target recall.  Documents that meet are
then compared exactly.

Documents with the same n-grams are one class and are compared once.  The members of a
large prefix group are compared block by block, each pair of blocks in its own group of
rows, and a group returns links counted per class and a spanning forest, never pairs.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, functions as F

from panelrank.llm.components import connected_components
from panelrank.llm.expressions import sendable
from panelrank.llm.shingle_sets import minhash, shingle_sets, text_groups
from panelrank.session import materialize

TREES, LEVELS, BITS = 10, 4, 16
BLOCK = 512
_NOWHERE = np.iinfo(np.int64).min


def prefix_length(threshold: float, recall: float, trees: int = TREES) -> int:
    """The longest prefix with which pairs at ``threshold`` meet in some tree often enough."""
    for length in range(LEVELS, 1, -1):
        if 1 - (1 - threshold**length) ** trees >= recall:
            return length
    return 1


def tree_labels(shingles: np.ndarray) -> np.ndarray:
    """The label of a set in each tree, its MinHash values from the highest bits down."""
    values = (minhash(shingles, TREES * LEVELS) >> np.uint64(32 - BITS)).reshape(TREES, LEVELS)
    shifts = np.arange(LEVELS - 1, -1, -1, dtype=np.uint64) * np.uint64(BITS)
    return np.bitwise_or.reduce(values << shifts, axis=1).view(np.int64)


def least_matches(threshold: float, miss: float = 1e-6, hashes: int = TREES * LEVELS) -> int:
    """How many MinHash values a pair at ``threshold`` shares at least, but for a chance of ``miss``."""
    total = 0.0
    for shared in range(hashes):
        total += math.comb(hashes, shared) * threshold**shared * (1 - threshold) ** (hashes - shared)
        if total > miss:
            return shared
    return hashes


def _signatures(docs: DataFrame, words: int) -> DataFrame:
    """``doc_id, text_hash, set_id, labels``; the last two are null for texts without words."""

    @F.pandas_udf("set_id long, labels array<long>")
    def sign(texts: pd.Series) -> pd.DataFrame:
        texts, rows = texts.fillna(""), []
        for part in text_groups(texts):
            for s in shingle_sets(list(texts.iloc[part]), words):
                rows.append((int(s.sum(dtype=np.uint64).view(np.int64)), tree_labels(s)) if len(s) else (None, None))
        out = pd.DataFrame(rows, columns=["set_id", "labels"])
        return out.astype({"set_id": "Int64"})

    signed = docs.select("doc_id", F.xxhash64("text").alias("text_hash"), sign("text").alias("s"))
    return materialize(signed.select("doc_id", "text_hash", "s.set_id", "s.labels"), "signatures")


def _promising(least: int):
    """The classes of each meeting place that share ``least`` MinHash values with another one there; for ``applyInPandas``."""

    def choose(rows: pd.DataFrame) -> pd.DataFrame:
        kept = []
        for _, group in rows.groupby("place", sort=False):
            values, side = np.stack(group["labels"].to_numpy()).view(np.uint16), group["side"].to_numpy()
            same = np.zeros((len(group), len(group)), np.uint8)
            for column in values.T:
                same += column[:, None] == column[None, :]
            near = same >= least
            np.fill_diagonal(near, False)
            if (side > 0).any():
                near &= side[:, None] != side[None, :]
            kept.append(group[near.any(1)])
        return pd.concat(kept)[["set_id", "leader", "place", "side"]]

    return choose


def overlap_links(shingles: list[np.ndarray], threshold: float) -> np.ndarray:
    """Which pairs of sets have a Jaccard similarity of at least ``threshold``, as a matrix."""
    sizes = np.fromiter(map(len, shingles), np.int64, len(shingles))
    values, column = np.unique(np.concatenate(shingles), return_inverse=True)
    shared = np.bincount(column) > 1
    place = np.cumsum(shared) - 1
    row = np.repeat(np.arange(len(shingles)), sizes)[shared[column]]
    column = place[column[shared[column]]]
    both = np.zeros((len(shingles), len(shingles)), np.float32)
    for at in range(0, int(shared.sum()), 8192):  # bounds the memory of long texts
        part = (column >= at) & (column < at + 8192)
        table = np.zeros((len(shingles), min(8192, int(shared.sum()) - at)), np.float32)
        table[row[part], column[part] - at] = 1
        both += table @ table.T
    union = sizes[:, None] + sizes[None, :] - both
    return both >= threshold * union - 1e-6


def _forest(linked: np.ndarray) -> np.ndarray:
    """For each row of a symmetric matrix of links, the first row of its component."""
    label = np.arange(len(linked))
    while True:
        least = np.minimum(label, np.where(linked, label[None, :], len(label)).min(1))
        least = least[least]
        if (least == label).all():
            return label
        label = least


def _first_common(one: np.ndarray, other: np.ndarray) -> np.ndarray:
    """The smallest value that each row of ``one`` shares with the same row of ``other``."""
    out = np.full(len(one), np.iinfo(np.int64).max)
    for column in other.T:
        shared = (one == column[:, None]) & (one != _NOWHERE)
        out = np.minimum(out, np.where(shared, one, np.iinfo(np.int64).max).min(1))
    return out


def _compare(threshold: float):
    """Compare the classes of each meeting place; for ``applyInPandas``."""

    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        out = []
        for _, group in rows.drop_duplicates(["place", "set_id"]).groupby("place", sort=False):
            ids, side, leader = group["set_id"].to_numpy(), group["side"].to_numpy(), int(group["leader"].iloc[0])
            linked = overlap_links(list(group["shingles"]), threshold)
            np.fill_diagonal(linked, False)
            if (side > 0).any():
                linked &= side[:, None] != side[None, :]  # each block meets itself elsewhere
            if not linked.any():
                continue
            roots = _forest(linked)
            widest = max(map(len, group["leaders"]))
            leaders = np.stack([np.pad(x, (0, widest - len(x)), constant_values=_NOWHERE) for x in group["leaders"]])
            copies, links = group["copies"].to_numpy(), np.zeros(len(ids), np.int64)
            a, b = np.nonzero(np.triu(linked))
            for at in range(0, len(a), 100_000):  # a pair counts at the first leader that both have met
                i, j = a[at : at + 100_000], b[at : at + 100_000]
                counts = _first_common(leaders[i], leaders[j]) == leader
                np.add.at(links, i[counts], copies[j[counts]])
                np.add.at(links, j[counts], copies[i[counts]])
            out.append(pd.DataFrame({"set_id": ids, "root": ids[roots], "links": links}))
        return pd.concat(out) if out else pd.DataFrame({"set_id": [], "root": [], "links": []}, dtype="int64")

    return compare


def near_duplicates(docs: DataFrame, words: int = 5, threshold: float = 0.8, recall: float = 0.999) -> DataFrame:
    """Group the rows of ``docs`` (doc_id, text) that are alike, directly or through others.

    Two documents are linked if the Jaccard similarity of their sets of ``words``-word
    shingles is at least ``threshold``; shorter texts have one shingle.  Case and the
    amount of white space don't count.

    Returns one row per row of ``docs``: ``doc_id``, ``text_hash`` (xxhash64 of the text),
    ``group_id`` (the smallest doc_id of its group, its own if it has no links),
    ``n_links`` (documents linked to it directly) and ``kept`` (true for one document of
    each group, the smallest; rows that repeat it are all marked).  Texts that are
    null or without words have no links and are kept.
    """
    signed = _signatures(docs, words)
    prefix = prefix_length(threshold, recall)
    rank = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "text_hash")
    classes = signed.where("set_id is not null").groupBy("set_id", "labels").agg(F.count("*").alias("copies"), F.min(rank).alias("first"))
    classes = materialize(classes, "classes")
    own = F.expr(f"transform(labels, (x, i) -> struct(i as tree, shiftright(x, {BITS * (LEVELS - prefix)}) as prefix))")
    members = classes.select("set_id", F.explode(own).alias("at")).select("set_id", "at.*")

    # All who share a prefix meet at its smallest member.  Copies share most of their
    # prefixes, so they have few leaders, and their shingles are sent to each of them once.
    crowds = members.groupBy("tree", "prefix").agg(F.min("set_id").alias("leader"), F.count("*").alias("n")).where("n > 1")
    led = materialize(members.join(crowds, ["tree", "prefix"]).select("set_id", "leader").distinct(), "led")
    # A crowd of up to BLOCK classes is one place.  A larger one is cut into blocks, and
    # each class goes to the places where its block meets itself and every other block.
    blocks = led.groupBy("leader").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks"))
    placed = led.join(blocks, "leader").withColumn("block", F.expr("cast(pmod(xxhash64(set_id), blocks) as int)"))
    placed = placed.withColumn("other", F.explode(F.expr("sequence(0, blocks - 1)"))).select(
        "set_id",
        "leader",
        F.xxhash64("leader", F.least("block", "other"), F.greatest("block", "other")).alias("place"),
        F.expr("case when block = other then 0 when block < other then 1 else 2 end").alias("side"),
    )
    bins = F.pmod("place", F.lit(max(1, led.count() // 500))).alias("bin")
    # Many meet by chance.  The signatures, which are small, tell who may have a partner.
    signed_places = placed.join(classes.select("set_id", "labels"), "set_id").groupBy(bins)
    places = signed_places.applyInPandas(_promising(least_matches(threshold)), "set_id long, leader long, place long, side int")
    wanted = places.groupBy("set_id").agg(
        F.collect_set("leader").alias("leaders"), F.collect_list(F.struct("leader", "place", "side")).alias("places")
    )
    wanted = wanted.join(classes, "set_id").select("set_id", "copies", "leaders", "places", F.col("first.doc_id").alias("_id"), F.col("first.text_hash").alias("_hash"))
    wanted = sendable(materialize(wanted, "wanted"))

    @F.pandas_udf("array<long>")
    def shingles(texts: pd.Series) -> pd.Series:
        return pd.Series([s.view(np.int64) for part in text_groups(texts) for s in shingle_sets(list(texts.iloc[part]), words)], dtype=object)

    texts = docs.select("doc_id", "text", F.xxhash64("text").alias("text_hash"))
    texts = texts.join(wanted, F.col("doc_id").eqNullSafe(F.col("_id")) & (F.col("text_hash") == F.col("_hash")))
    sets = texts.select("set_id", "copies", "leaders", "places", shingles("text").alias("shingles"))
    sets = sets.select("set_id", "copies", "leaders", "shingles", F.inline("places"))
    found = sets.groupBy(bins).applyInPandas(_compare(threshold), "set_id long, root long, links long")
    found = materialize(found, "links")

    groups = connected_components(found.where("set_id <> root").select(F.col("set_id").alias("a"), F.col("root").alias("b")))
    links = found.groupBy("set_id").agg(F.sum("links").alias("others"))
    facts = classes.select("set_id", "copies").join(links, "set_id", "left").join(groups.withColumnRenamed("node", "set_id"), "set_id", "left")
    facts = facts.where("copies > 1 or component is not null").select(
        "set_id",
        F.coalesce("component", "set_id").alias("component"),
        (F.col("copies") - 1 + F.coalesce("others", F.lit(0))).alias("n_links"),
    )
    joined = signed.drop("labels").join(facts, "set_id", "left")
    first = joined.where("component is not null").groupBy("component").agg(F.min(rank).alias("first"))
    return joined.join(first, "component", "left").select(
        "doc_id",
        "text_hash",
        F.when(F.col("first").isNull(), F.col("doc_id")).otherwise(F.col("first.doc_id")).alias("group_id"),
        F.coalesce("n_links", F.lit(0)).alias("n_links"),
        (F.col("first").isNull() | (rank == F.col("first"))).alias("kept"),
    )


def drop_near_duplicates(docs: DataFrame, words: int = 5, threshold: float = 0.8) -> DataFrame:
    """``docs`` with one document of each near-duplicate group, and one of rows repeated exactly."""
    judged = near_duplicates(docs, words, threshold).groupBy("doc_id", "text_hash").agg(
        F.first("kept").alias("kept"), F.count("*").alias("repeats")
    )
    judged = judged.where("not kept or repeats > 1").select(F.col("doc_id").alias("_id"), F.col("text_hash").alias("_hash"), "kept")
    judged = sendable(materialize(judged.withColumnRenamed("kept", "_kept"), "judged"))
    rows = docs.select(F.struct("*").alias("row")).select("row", F.col("row.doc_id").alias("id"), F.xxhash64("row.text").alias("hash"))
    rows = rows.join(judged, F.col("id").eqNullSafe(F.col("_id")) & (F.col("hash") == F.col("_hash")), "left")
    alone = rows.where("_kept is null").select("row.*")
    return alone.unionByName(rows.where("_kept").dropDuplicates(["id", "hash"]).select("row.*"))


def document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups of all stored documents."""
    return near_duplicates(spark.read.parquet(f"{folder}/documents.parquet")).drop("text_hash")
