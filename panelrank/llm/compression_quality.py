"""Quality rules on repetition and on how well texts compress."""

from __future__ import annotations

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.types import BooleanType, DoubleType, LongType, StructField, StructType

#: Compressed size as a share of the size that prose keeps to: (bytes up to, least, most).
#: Short texts compress badly and vary more, so their band is wider.
RATIO_BANDS = (
    (64, 0.0, 2.0),
    (256, 0.30, 1.30),
    (1024, 0.25, 0.85),
    (4096, 0.20, 0.74),
    (float("inf"), 0.15, 0.72),
)
CHUNK_BYTES = 2048

_SPACES = " \t\n\x0b\x0c\r"
_SYMBOLS = "#*$%&|<>"
_MEASURES = StructType(
    [StructField(n, LongType()) for n in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")]
    + [StructField("ratio", DoubleType()), StructField("bad_chunks", DoubleType()), StructField("in_bands", BooleanType())]
)


def repeated_words(words: list[bytes], window: int = 3) -> int:
    """How many words lie in a window of ``window`` words that occurs at least twice."""
    if len(words) <= window:
        return 0
    known = {word: i for i, word in enumerate(dict.fromkeys(words))}
    ids = np.fromiter(map(known.__getitem__, words), np.int64, len(words))
    keys = ids[: len(ids) - window + 1]
    for k in range(1, window):
        if len(known) * (int(keys.max()) + 1) >= 2**62:
            keys = np.unique(keys, return_inverse=True)[1]
        keys = keys * len(known) + ids[k : len(ids) - window + 1 + k]
    _, which, times = np.unique(keys, return_inverse=True, return_counts=True)
    starts = np.flatnonzero(times[which] > 1)
    hit = np.zeros(len(words), bool)
    for k in range(window):
        hit[starts + k] = True
    return int(hit.sum())


def duplicate_lines(text: str) -> int:
    """How many lines that hold a word equal an earlier line."""
    lines = [line for line in text.split("\n") if line.strip(_SPACES)]
    return len(lines) - len(set(lines))


def in_band(size: int, compressed: int) -> bool:
    """Whether a compressed size is usual for prose of ``size`` bytes."""
    least, most = next((lo, hi) for top, lo, hi in RATIO_BANDS if size <= top)
    return least * size <= compressed <= most * size


def measure(text: str | None, compressor: zstandard.ZstdCompressor, worst_share: float) -> tuple:
    """The measures of one text, in the order of the result's columns."""
    text = text or ""
    data = text.encode("utf-8", "surrogatepass")
    words = data.split()
    if not data:
        return 0, 0, 0, 0, 0, None, 0.0, True
    whole = len(compressor.compress(data))
    bad = 0
    if len(data) > CHUNK_BYTES:
        for at in range(0, len(data), CHUNK_BYTES):
            chunk = data[at : at + CHUNK_BYTES]
            bad += len(chunk) * (not in_band(len(chunk), len(compressor.compress(chunk))))
    share = bad / len(data)
    return (
        len(words),
        len(text) - sum(map(text.count, _SPACES)),
        sum(map(text.count, _SYMBOLS)),
        duplicate_lines(text),
        repeated_words(words),
        whole / len(data),
        share,
        in_band(len(data), whole) and share <= worst_share,
    )


def judge_quality(docs: DataFrame, least_words: int = 50, most_repeated: float = 0.5, worst_share: float = 0.3) -> DataFrame:
    """Measure every row of ``docs`` (doc_id, text) and tell which to keep.

    Words are separated by ASCII white space.  A document fails the base rules with
    fewer than ``least_words`` words or with more than the share ``most_repeated`` of
    its words in three-word windows that recur in it.  One that passes is kept if the
    compression ratio of the whole text lies in the band of its length and at most
    ``worst_share`` of the text lies in 2 KiB chunks outside theirs.  Too small a ratio
    means repetition, too large a one random characters or encoded data.

    Returns one row per row of ``docs``: ``doc_id``, the counts, ``base_failed``,
    ``kept``, ``ratio`` (null for no text) and ``bad_chunks``.  A null text is an empty one.
    """

    @F.pandas_udf(_MEASURES)
    def measured(texts: pd.Series) -> pd.DataFrame:
        compressor = zstandard.ZstdCompressor(level=3, write_content_size=False)
        return pd.DataFrame([measure(t, compressor, worst_share) for t in texts], columns=_MEASURES.names)

    rows = docs.select("doc_id", measured("text").alias("m")).select("doc_id", "m.*")
    failed = (F.col("n_words") < least_words) | (F.col("n_repeat_words") > most_repeated * F.col("n_words"))
    return rows.select(
        "doc_id",
        *_MEASURES.names[:5],
        failed.alias("base_failed"),
        (~failed & F.col("in_bands")).alias("kept"),
        "ratio",
        "bad_chunks",
    )


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality measures and the verdict for every stored document."""
    return judge_quality(spark.read.parquet(f"{folder}/documents.parquet"))
