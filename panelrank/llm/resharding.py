"""Moves documents between shards so that every shard gets the size it should have.

The sizes of the old shards and the capacities of the new ones make a minimum-cost flow
problem: a byte that stays costs nothing, one that moves costs what its way costs.  The
solution says how many bytes go from which shard to which.  It only needs one number per
shard, so it is found at once, however much the shards hold.

Each old shard is then read as a sequence of blocks, and the flow cuts that sequence into one
stretch per destination.  Shards that gain or lose rows are written anew; the others stay
as they are.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from panelrank.session import fresh_dir, materialize

SHARDS = 40
#: Rows that are laid out together, and fewest blocks of a shard.
BLOCK_ROWS, LEAST_BLOCKS = 20_000, 8
#: What a row takes besides its text, in bytes.
ROW_BYTES = 16


def cheapest_flow(supply: Sequence[int], capacity: Sequence[int], cost: np.ndarray) -> np.ndarray:
    """Amounts to send from each source to each target at the least total cost.

    All supplies go out; the capacities must be able to hold them.  Successive shortest
    paths: each round sends as much as fits along the cheapest way that is left, which may
    take back what an earlier round sent.
    """
    left, room = np.array(supply, dtype=object), np.array(capacity, dtype=object)
    if left.sum() > room.sum():
        raise ValueError("the shards are larger than the capacities")
    flow = np.zeros(cost.shape, dtype=object)
    while (left > 0).any():
        source = np.where(left > 0, 0.0, np.inf)
        target, via = np.full(len(room), np.inf), np.zeros(len(room), int)
        back = np.full(len(left), -1)
        while True:
            reach = source[:, None] + cost
            nearer = reach.min(0) < target - 1e-9
            via[nearer], target[nearer] = reach.argmin(0)[nearer], reach.min(0)[nearer]
            undo = np.where(flow > 0, target[None, :] - cost, np.inf)
            nearer = undo.min(1) < source - 1e-9
            if not nearer.any():
                break
            back[nearer], source[nearer] = undo.argmin(1)[nearer], undo.min(1)[nearer]
        end = int(np.where(room > 0, target, np.inf).argmin())
        way, at = [], end
        while True:
            start = int(via[at])
            way.append((start, at, 1))
            if back[start] < 0:
                break
            at = int(back[start])
            way.append((start, at, -1))
        amount = min([left[start], room[end], *[flow[i, j] for i, j, sign in way if sign < 0]])
        for i, j, sign in way:
            flow[i, j] += sign * amount
        left[start] -= amount
        room[end] -= amount
    return flow


def even_capacities(total: int, shards: int) -> list[int]:
    """``total`` in ``shards`` parts that differ by one at most."""
    return [total // shards + (k < total % shards) for k in range(shards)]


def reshard(docs: DataFrame, path: str, capacities: Sequence[int] | int = SHARDS, cost: np.ndarray | None = None) -> DataFrame:
    """Give each shard of ``docs`` (doc_id, text, shard and others) its new size, moving as little as possible.

    ``shard`` numbers the old shards from 0.  ``capacities`` are the new shards' sizes in
    bytes, or their number if all should be equal.  A row takes the bytes of its text in
    UTF-8 and ``ROW_BYTES`` more; a null text has none.  ``cost`` says what it costs to move
    a byte from an old shard to a new one: 1 if not given, and 0 where it stays.

    Shards that gain or lose rows are written to ``path``, a new folder, as Parquet files
    under ``shard=<number>``.  Returns all rows of ``docs`` with their new ``shard`` and
    ``slot``, their place in it, counted from 0 without gaps.  A shard misses its size by no
    more than one row for each shard that it exchanges rows with.
    """
    spark = docs.sparkSession
    columns = [c for c in docs.columns if c not in ("shard", "slot")]
    size = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long") + ROW_BYTES
    rows = docs.select(F.struct(*columns).alias("row"), F.col("shard").cast("int").alias("old"), size.alias("size"), F.xxhash64("doc_id").alias("key"))
    held = {r["old"]: r for r in rows.groupBy("old").agg(F.sum("size").alias("size"), F.count("*").alias("n")).collect()}
    old = [held[k]["size"] if k in held else 0 for k in range(max(held, default=0) + 1)]
    capacities = even_capacities(sum(old), capacities) if isinstance(capacities, int) else list(capacities)
    if cost is None:
        cost = 1.0 - np.eye(len(old), len(capacities))
    flow = cheapest_flow(old, capacities, cost)
    stays = [k for k in range(len(old)) if k < len(capacities) and flow[k, k] == flow[k].sum() == flow[:, k].sum()]

    # Each old shard's stretches, what stays first: where they end and where they go.
    ways = []
    for k, sent in enumerate(flow):
        order = sorted(np.flatnonzero(sent), key=lambda j: (j != k, j))
        ends = np.cumsum([sent[j] for j in order])
        rows_held = held[k]["n"] if k in held else 1
        stretches = [(int(e), int(j)) for e, j in zip(ends, order, strict=True)]
        ways.append((k, max(LEAST_BLOCKS, -(-rows_held // BLOCK_ROWS)), old[k] // rows_held, stretches))
    ways = F.broadcast(spark.createDataFrame(ways, "old int, blocks long, mean long, ways array<struct<upto: long, shard: int>>"))

    # Rows above the mean size come first, so that most cuts fall between small ones.
    block = F.expr("pmod(key, blocks) + if(size > mean, 0, blocks)")
    blocked = rows.join(ways, "old").withColumn("block", block).drop("blocks", "mean")
    sizes = materialize(blocked.groupBy("old", "block").agg(F.sum("size").alias("bytes")), "block_sizes")
    ahead = F.sum("bytes").over(Window.partitionBy("old").orderBy("block")) - F.col("bytes")
    ahead = sizes.select("old", "block", ahead.alias("ahead"))
    within = Window.partitionBy("old", "block").orderBy(F.col("row.doc_id"), "size")
    placed = blocked.withColumns({"place": F.row_number().over(within), "end": F.sum("size").over(within.rowsBetween(Window.unboundedPreceding, 0))})
    middle = F.col("ahead") + F.col("end") - F.col("size") / 2
    goal = F.coalesce(F.filter("ways", lambda w: middle <= w["upto"])[0], F.element_at("ways", -1))["shard"]
    placed = placed.join(ahead, ["old", "block"]).select("row", "old", "block", "place", goal.alias("shard"))

    changed = placed.where(~F.col("shard").isin(stays)) if stays else placed
    changed.write.partitionBy("shard").parquet(path)
    new = spark.read.schema(changed.schema).parquet(path)
    if stays:
        new = new.unionByName(placed.where(F.col("shard").isin(stays)))
    parts = new.groupBy("shard", "old", "block").agg(F.count("*").alias("n"), F.min("place").alias("first"))
    before = F.sum("n").over(Window.partitionBy("shard").orderBy("old", "block")) - F.col("n")
    offsets = materialize(parts.select("shard", "old", "block", (before - F.col("first")).alias("offset")), "slot_offsets")
    return new.join(offsets, ["shard", "old", "block"]).select("row.*", "shard", (F.col("offset") + F.col("place")).alias("slot"))


def shard_digests(docs: DataFrame) -> DataFrame:
    """Where each row of :func:`reshard` lies, with its size and a checksum of its text."""
    text = F.coalesce("text", F.lit(""))
    return docs.select(
        "doc_id",
        (F.octet_length(text).cast("long") + ROW_BYTES).alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def resharded_documents(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """Documents in equally large shards, from ``docs`` with their present ``shard``."""
    return shard_digests(reshard(docs, fresh_dir(spark, "shards")))
