"""Passages in which the same words come round again and again.

A run is a stretch of words with a period: each word equals the one a fixed number of
words (the lag) before it.  Words are taken in order.  Each looks up where the words up to
it stood last; that lag is its active diagonal, and as long as the next word keeps the
lag, the diagonal's match length grows by one.  When the lag changes, a diagonal that is
long enough is given out as a run.

A single frequent word has very many earlier occurrences, nearly all of them useless.  So
a word is looked up together with the words before it: 16 of them for lags up to 16, and
twice as many for each further doubling of the lag.  A run of three periods always holds
such a group twice, and then only its nearest earlier occurrence can be the smallest
period.  That leaves one active lag per word and group size, also in a text that repeats
one word a million times.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, functions as F

from panelrank.llm.shingle_sets import scrambled, text_groups

#: Fewest words and fewest periods of a run, and words that are looked up together at first.
LEAST_WORDS, LEAST_PERIODS, GROUP = 24, 3, 16

RUNS = "runs array<struct<start: long, length: long, period: long>>, collapsed string"


def _joined(codes: np.ndarray, at: np.ndarray, width: int) -> np.ndarray:
    """Hashes of ``2 * width`` words up to ``at`` from those of ``width`` words."""
    return scrambled(scrambled(codes[at - width]) + codes[at])


def find_runs(words: np.ndarray, first: np.ndarray) -> np.ndarray:
    """The runs of several texts laid end to end, as rows of start, length and period.

    ``words`` holds a 64-bit hash per word and ``first`` the place of its text's first
    word.  Runs are maximal, and ``period`` is the smallest one.
    """
    place = np.arange(len(words)) - first
    codes, width = words, 1
    while width < GROUP:
        at = np.flatnonzero(place >= 2 * width - 1)
        wider = np.zeros_like(codes)
        wider[at] = _joined(codes, at, width)
        codes, width = wider, 2 * width
    found, shortest = [np.empty((0, 3), np.int64)], 1
    at = np.flatnonzero(place >= width - 1)
    while len(at):
        order = at[np.argsort(codes[at], kind="stable")]
        now, before = order[1:], order[:-1]
        same = (codes[now] == codes[before]) & (first[now] == first[before])
        now, before = now[same], before[same]
        lag = np.zeros(len(words), np.int64)
        lag[now] = now - before
        active = np.flatnonzero((lag >= shortest) & (lag <= width))
        opened = np.flatnonzero((np.diff(active, prepend=-2) != 1) | (np.diff(lag[active], prepend=-1) != 0))
        period = lag[active[opened]]
        length = np.diff(np.append(opened, len(active))) + width - 1 + period
        runs = np.column_stack([active[opened] - width + 1 - period, length, period])
        found.append(runs[length >= np.maximum(LEAST_WORDS, LEAST_PERIODS * period)])

        repeated = np.zeros(len(words), bool)
        repeated[now] = repeated[before] = True
        at = np.flatnonzero(repeated & (place >= 2 * width - 1))
        at = at[repeated[at - width]]
        wider = np.zeros_like(codes)
        wider[at] = _joined(codes, at, width)
        codes, shortest, width = wider, width + 1, 2 * width
    return np.concatenate(found)


def _collapse(texts: list[str]) -> tuple[list, list]:
    """For each text its runs, in order, and its words without the repeated periods."""
    rows = [t.encode().split() for t in texts]  # bytes split at ASCII white space only
    ends = np.cumsum([0, *map(len, rows)])
    flat = [w for row in rows for w in row]
    index = {w: i for i, w in enumerate(dict.fromkeys(flat), 1)}
    words = scrambled(np.fromiter(map(index.__getitem__, flat), np.uint64, len(flat)))
    first = np.repeat(ends[:-1], np.diff(ends))
    found = find_runs(words, first)
    found = found[np.lexsort((found[:, 2], found[:, 0]))]
    edges = np.zeros(len(flat) + 1, np.int64)
    np.add.at(edges, found[:, 0] + found[:, 2], 1)
    np.add.at(edges, found[:, 0] + found[:, 1], -1)
    dropped = np.cumsum(edges) > 0
    own = np.searchsorted(found[:, 0], ends)
    runs, collapsed = [], []
    for k, row in enumerate(rows):
        mine = found[own[k] : own[k + 1]]
        runs.append([{"start": int(s - ends[k]), "length": int(n), "period": int(p)} for s, n, p in mine])
        if len(mine):
            row = [w for w, gone in zip(row, dropped[ends[k] : ends[k + 1]], strict=True) if not gone]
        collapsed.append(b" ".join(row).decode())
    return runs, collapsed


def _runs(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
    for texts in batches:
        texts = texts.fillna("")
        runs, collapsed = [], []
        for part in text_groups(texts, 2_000_000):
            for out, own in zip((runs, collapsed), _collapse(list(texts.iloc[part])), strict=True):
                out.extend(own)
        yield pd.DataFrame({"runs": runs, "collapsed": collapsed})


def periodic_runs(docs: DataFrame) -> DataFrame:
    """The periodic runs of each row of ``docs`` (doc_id, text), and its text without their repeats.

    A run has at least ``LEAST_WORDS`` words and ``LEAST_PERIODS`` periods.  Words are
    separated by ASCII white space and compared as written.

    Returns one row per row of ``docs``: ``doc_id``, ``runs`` (``start``, counted in words
    from 0, ``length`` and ``period``, by start, then period) and ``collapsed`` (the words,
    joined by single spaces, without those that a run holds after its first period).  A
    null text and one without words have no runs and an empty ``collapsed``.
    """
    return docs.select("doc_id", F.pandas_udf(_runs, RUNS)("text").alias("r")).select("doc_id", "r.*")


def run_digests(found: DataFrame) -> DataFrame:
    """Per row of :func:`periodic_runs` the number of runs, the one with the most periods, and digests."""
    most = F.array_max(F.transform("runs", lambda r: F.struct(r["length"] / r["period"], -r["start"], -r["period"], r.alias("run"))))["run"]
    lines = F.transform("runs", lambda r: F.concat_ws(",", r["start"], r["length"], r["period"]))
    lines = F.array_join(F.transform(lines, lambda line: F.concat(line, F.lit("\n"))), "")
    return found.withColumn("most", most).select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        *[F.col("most")[c].alias(c) for c in ("start", "length", "period")],
        F.expr("1000 * most.length div most.period").alias("exponent_milli"),
        F.sha2(lines.cast("binary"), 256).alias("runs_sha256"),
        F.sha2(F.col("collapsed").cast("binary"), 256).alias("collapsed_sha256"),
    )


def document_runs(spark: SparkSession, folder: str) -> DataFrame:
    """Periodic runs of all stored documents."""
    return run_digests(periodic_runs(spark.read.parquet(f"{folder}/documents.parquet")))
