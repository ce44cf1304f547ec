"""Toxicity by compression distance.

Two Zstandard dictionaries are built from labelled texts, one of the words that mark
toxic texts and one of the words usual in ordinary texts.  Each window of a text is
compressed with both; a window that the toxic dictionary shortens more speaks for
toxicity.  Since the compressor also matches parts of words, inflected and unseen forms
of a known insult count too.  A logistic curve calibrated on labelled texts turns the
windows of a text into a score.
"""

from __future__ import annotations

import re
from typing import NamedTuple

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F
from pyspark.sql.types import DoubleType

from panelrank.session import materialize

_WINDOW = re.compile(r"[^\W_]{3,40}")
#: Put around each window: the runs shrink to matches of a fixed cost, and keep the
#: compressor from storing short windows as they are and from skipping their last bytes.
_FRAME = b"\0" * 32
#: Bytes saved at which windows are counted, from a weak to a clear sign.
_SAVED = (1, 2, 3, 4, 5, 6)


class ToxicityModel(NamedTuple):
    """Raw contents of both dictionaries, the share of an ordinary text's windows that count at
    each of ``_SAVED``, and the weights of ``features`` with the intercept first."""

    toxic: bytes
    ordinary: bytes
    usual: tuple[float, ...]
    weights: tuple[float, ...]


class Distances(dict):
    """Bytes that the toxic dictionary saves over the ordinary one, by window."""

    def __init__(self, toxic: bytes, ordinary: bytes, most: int = 500_000):
        super().__init__()
        self.most = most
        self.sizes = []
        for content in (ordinary, toxic):
            held = zstandard.ZstdCompressionDict(content, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
            settings = zstandard.ZstdCompressionParameters(
                strategy=zstandard.STRATEGY_GREEDY, min_match=4, window_log=18, hash_log=17, chain_log=17, search_log=5,
                write_content_size=False, write_dict_id=False,
            )
            self.sizes.append(zstandard.ZstdCompressor(dict_data=held, compression_params=settings))

    def __missing__(self, window: str) -> int:
        if len(self) >= self.most:
            self.clear()
        data = b"%b %b %b" % (_FRAME, window.encode(), _FRAME)
        ordinary, toxic = (len(c.compress(data)) for c in self.sizes)
        self[window] = ordinary - toxic
        return self[window]


def window_counts(text: str | None, distances: Distances) -> list[int]:
    """How many windows of a whole text speak for toxicity, weakly to clearly, and how many it has."""
    found = np.fromiter(map(distances.__getitem__, _WINDOW.findall((text or "").lower())), np.int64)
    return [int((found >= least).sum()) for least in _SAVED] + [len(found)]


def features(counts: np.ndarray, usual: np.ndarray) -> np.ndarray:
    """What the ``window_counts`` of texts say: their size, and by how much they exceed what is
    usual in ordinary texts of that length, so that long texts aren't toxic by chance."""
    chance = usual * counts[:, -1:]
    excess = (counts[:, :-1] - chance) / np.sqrt(chance + 1)
    return np.column_stack([np.log1p(counts), np.arcsinh(excess)])


def _dictionary(words: DataFrame, rows: list[int], own: int, ratio: float, size: int) -> bytes:
    """The words that mark texts of label ``own``, the best last, where matches cost least.

    ``words`` (word, n0, n1) counts the texts of either label with a word, ``rows`` all texts.
    """
    share, other = F.col(f"n{own}") / rows[own], (F.col(f"n{1 - own}") + 1) / rows[1 - own]
    marks = words.where((F.col(f"n{own}") >= 3) & (share > ratio * other)).orderBy(share.desc(), "word")
    best = [r["word"] for r in marks.select("word").limit(size // 4).collect()]  # with its space a word has four bytes or more
    return " ".join(reversed(best)).encode()[-size:] + b" " + _FRAME


def _logistic(x: np.ndarray, y: np.ndarray, penalty: float = 1.0, rounds: int = 30) -> np.ndarray:
    """Weights of a ridge logistic regression by Newton's method, the intercept first."""
    x = np.column_stack([np.ones(len(x)), x])
    w, ridge = np.zeros(x.shape[1]), penalty * np.diag([1e-6] + [1.0] * (x.shape[1] - 1))
    for _ in range(rounds):
        p = 1 / (1 + np.exp(-x @ w))
        w += np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + ridge, x.T @ (y - p) - ridge @ w)
    return w


def fit_documents(docs: DataFrame, labels: DataFrame, most_rows: int = 4000, dictionary_size: int = 64 << 10) -> ToxicityModel:
    """Fit on the ``docs`` (doc_id, text) that ``labels`` (doc_id, toxic) mark 0 or 1.

    At most ``most_rows`` labels of each kind are used, the first by a hash of ``doc_id``,
    with their whole texts.  Half of either kind builds the dictionaries, the other half
    calibrates the score.  The driver gets the words of the dictionaries and a few numbers
    for each text.  Scoring has no such bounds.  Null texts and labels are left out.
    """
    known = labels.select("doc_id", "toxic", F.xxhash64("doc_id").alias("h")).distinct()
    chosen = [known.where(F.col("toxic") == label).orderBy("h").limit(most_rows) for label in (0, 1)]
    builds = F.row_number().over(Window.partitionBy("toxic").orderBy("h")) % 2 == 1
    chosen = chosen[0].unionByName(chosen[1]).withColumn("builds", builds)
    rows = docs.select("doc_id", "text").where("text is not null").join(F.broadcast(chosen), "doc_id")
    sample = materialize(rows.groupBy("h", "toxic", "builds").agg(F.min("text").alias("text")), "labelled_texts")

    @F.pandas_udf("array<string>")
    def windows(texts: pd.Series) -> pd.Series:
        return texts.map(lambda t: list(set(_WINDOW.findall(t.lower()))))

    building = sample.where("builds")
    counts = [F.count_if(F.col("toxic") == label).alias(f"n{label}") for label in (0, 1)]
    texts = [max(n, 1) for n in building.agg(*counts).first()]
    words = materialize(building.select("toxic", F.explode(windows("text")).alias("word")).groupBy("word").agg(*counts), "window_counts")
    toxic, ordinary = _dictionary(words, texts, 1, 4.0, dictionary_size), _dictionary(words, texts, 0, 0.25, dictionary_size)

    @F.pandas_udf("array<long>")
    def counted(texts: pd.Series) -> pd.Series:
        distances = Distances(toxic, ordinary)
        return texts.map(lambda t: window_counts(t, distances))

    rest = sample.where("not builds").select("h", "toxic", counted("text").alias("n")).toPandas().sort_values(["h", "toxic"])
    found, label = np.array(rest["n"].tolist(), float).reshape(-1, len(_SAVED) + 1), rest["toxic"].to_numpy(float)
    plain = found[label == 0].sum(0)
    usual = plain[:-1] / max(plain[-1], 1)
    return ToxicityModel(toxic, ordinary, tuple(usual.tolist()), tuple(_logistic(features(found, usual), label).tolist()))


def toxicity_score(text: Column, model: ToxicityModel) -> Column:
    """The chance, from 0 to 1, that ``text`` is toxic; a null text counts as an empty one."""
    weights, usual = np.array(model.weights), np.array(model.usual)

    @F.pandas_udf(DoubleType())
    def score(texts: pd.Series) -> pd.Series:
        distances = Distances(model.toxic, model.ordinary)
        counts = np.array([window_counts(t, distances) for t in texts], float).reshape(-1, len(_SAVED) + 1)
        return pd.Series(1 / (1 + np.exp(-(weights[0] + features(counts, usual) @ weights[1:]))))

    return score(text)


def held_out(doc_id: Column) -> Column:
    """Whether a document's label is kept for measuring the score: a third, by a checksum of the id."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 3 == 1, F.lit(False))


def learned_model(spark: SparkSession, folder: str) -> ToxicityModel:
    """The model learned from the stored labels, without those held out."""
    docs, labels = (spark.read.parquet(f"{folder}/{t}.parquet") for t in ("documents", "labels"))
    return fit_documents(docs, labels.where(~held_out(F.col("doc_id"))))


def score_documents(docs: DataFrame, model: ToxicityModel, threshold: float = 0.7) -> DataFrame:
    """``doc_id, held_out, score, predicted`` for every row of ``docs`` (doc_id, text)."""
    scored = docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), toxicity_score(F.col("text"), model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every stored document."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    return score_documents(docs, learned_model(spark, folder))
