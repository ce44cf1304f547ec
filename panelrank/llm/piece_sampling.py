"""Sampled subword segmentation with a SentencePiece vocabulary, and its exact inverse.

A text is cut at white space and between word and other characters; no piece spans
such a border, nor a cut every 48 characters in longer runs.  Each segment has a lattice
of all ways to write it as pieces.  Forward filtering sums the weights of the ways to
reach each position; backward sampling then draws a segmentation in proportion to its
weight.  Both run over all segments of a batch at once, the first over distinct ones.

White space is kept as it is and characters without a piece are written as bytes, so
that decoding gives back the text exactly.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator, Sequence
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import Column, DataFrame, SparkSession, functions as F
from pyspark.sql.types import ArrayType, BooleanType, IntegerType, StringType, StructType

MODEL_FILE = "piece_bpe_32k.model"
_SEGMENT = re.compile(r" {0,16}(?:\w{1,48}|[^\w ]{1,48})| {1,48}")
_GOLDEN = np.uint64(0x9E3779B97F4A7C15)
_POWERS = np.cumprod(np.array([1] + [0x5851F42D4C957F2D] * 63, np.uint64))


def default_model() -> str:
    """The vocabulary file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], MODEL_FILE)


class Vocabulary:
    """Pieces with their sampling weights, found by the hash of their characters."""

    def __init__(self, model: bytes, alpha: float = 1.0):
        """``alpha`` sharpens the choice: 0 makes all segmentations equally likely."""
        own = sentencepiece.SentencePieceProcessor(model_proto=model)
        self.bytes, self.byte_ids, texts = [], np.zeros(256, np.int32), {}
        for i in range(own.get_piece_size()):
            piece = own.id_to_piece(i)
            if own.is_byte(i):
                self.bytes.append(bytes([int(piece[3:5], 16)]))
                self.byte_ids[self.bytes[-1][0]] = i
            elif own.is_control(i) or own.is_unknown(i):
                self.bytes.append(b"")
            else:
                texts[piece.replace("▁", " ")] = i
                self.bytes.append(piece.replace("▁", " ").encode())
        for code in range(128):
            texts.setdefault(chr(code), int(self.byte_ids[code]))
        # Merge order stands for frequency, which falls about as 1 / rank.  A factor for
        # each character, which all segmentations share, keeps long products in range.
        ranked = sorted(texts, key=lambda t: -own.get_score(texts[t]))
        weight = {t: (rank + 10.0) ** -alpha * 100.0 ** len(t) for rank, t in enumerate(ranked)}
        self.longest = max(map(len, texts))
        self.by_length = []
        for length in range(1, self.longest + 1):
            same = [t for t in texts if len(t) == length]
            codes = np.frombuffer("".join(same).encode("utf-32-le"), np.uint32).reshape(-1, length)
            hashes = (codes * _POWERS[length - 1 :: -1][:length]).sum(1, dtype=np.uint64) if same else np.empty(0, np.uint64)
            order = np.argsort(hashes)
            ids, weights = np.array([texts[t] for t in same], np.int32), np.array([weight[t] for t in same])
            maybe = np.zeros(1 << 18, bool)
            maybe[hashes >> np.uint64(46)] = True
            self.by_length.append((maybe, hashes[order], ids[order], weights[order]))

    def text(self, pieces: np.ndarray) -> str:
        """The text that piece ids stand for."""
        return b"".join([self.bytes[i] for i in pieces.tolist()]).decode("utf-8", "surrogatepass")

    def find(self, hashes: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Which of ``hashes`` belong to pieces of this length, the pieces and their weights."""
        maybe, known, ids, weights = self.by_length[length - 1]
        hit = np.flatnonzero(maybe[hashes >> np.uint64(46)])
        found = np.searchsorted(known, hashes[hit])
        found[found == len(known)] = 0
        right = known[found] == hashes[hit] if len(known) else np.zeros(0, bool)
        return hit[right], ids[found[right]], weights[found[right]]


def _lattices(segments: list[str], vocabulary: Vocabulary) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The lattices of ``segments``, which are sorted by falling length, with their forward sums.

    Row ``starts[p] + i`` of the tables belongs to character ``p`` of segment ``i``, so
    that all segments advance together by plain slices.  Returns ``starts`` and, for each
    row and piece length, the piece that ends there and the cumulative chance to draw
    it.  A character without a piece has its negative code point in place of a piece.
    """
    sizes = np.fromiter(map(len, segments), np.int64, len(segments))
    joined = np.frombuffer("".join(segments).encode("utf-32-le", "surrogatepass"), np.uint32)
    first = np.cumsum(sizes) - sizes
    alive = np.searchsorted(-sizes, -np.arange(sizes[0]), side="left")  # segments longer than p
    starts = np.concatenate([[0], np.cumsum(alive)])
    pieces = np.zeros((starts[-1], vocabulary.longest), np.int32)
    width = -(-vocabulary.longest // 8) * 8  # whole machine words, for counting
    chances = np.zeros((starts[-1], width), np.float32)
    codes: list[np.ndarray] = []
    forward = [np.ones(len(segments))]  # before the first character
    for place, n in enumerate(alive.tolist()):
        codes.append(joined[first[:n] + place].astype(np.uint64))
        hashes, total = np.zeros(n, np.uint64), np.zeros(n)
        sums = np.zeros((n, min(place + 1, vocabulary.longest)))  # far beyond the range of single precision
        rows = slice(starts[place], starts[place + 1])
        for length in range(1, min(place + 1, vocabulary.longest) + 1):
            hashes += codes[place - length + 1][:n] * _POWERS[length - 1]
            hit, ids, weights = vocabulary.find(hashes, length)
            total[hit] += weights * forward[place - length + 1][hit]
            pieces[rows, length - 1][hit] = ids
            if length == 1 and len(hit) < n:
                bare = np.setdiff1d(np.arange(n), hit, assume_unique=True)
                total[bare] = 1e-3 * forward[place][bare]
                pieces[rows, 0][bare] = -codes[place][bare].astype(np.int32)
            sums[:, length - 1] = total
        forward.append(total)
        chances[rows, :length] = sums / total[:, None]
        chances[rows, length - 1 :] = 1.0
    return starts, pieces, chances


def _mixed(x: np.ndarray) -> np.ndarray:
    """Scrambled 64-bit integers (the finalizer of splitmix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def sample_pieces(texts: list[str], seeds: np.ndarray, vocabulary: Vocabulary) -> list[np.ndarray]:
    """A sampled segmentation of each text.  It depends on the text and its seed alone."""
    rows = [_SEGMENT.findall(t) for t in texts]
    lengths = np.fromiter(map(len, rows), np.int64, len(rows))
    total = int(lengths.sum())
    if not total:
        return [np.empty(0, np.int32) for _ in texts]
    known = sorted(set(chain.from_iterable(rows)), key=len, reverse=True)
    index = dict(zip(known, range(len(known)), strict=True))
    segment = np.fromiter(map(index.__getitem__, chain.from_iterable(rows)), np.int64, total)
    starts, pieces, chances = _lattices(known, vocabulary)
    left = np.fromiter(map(len, known), np.int64, len(known))[segment]
    place = (np.arange(total) - np.repeat(np.cumsum(lengths) - lengths, lengths)).astype(np.uint64)
    state = _mixed(np.repeat(seeds.astype(np.uint64), lengths) + (place + np.uint64(1)) * _GOLDEN)
    active, steps = np.arange(total), []
    count = np.zeros(total, np.int64)
    while len(active):
        state = _mixed(state + _GOLDEN)
        at = starts[left - 1] + segment
        below = chances[at] <= ((state >> np.uint64(41)).astype(np.float32) / np.float32(2**23))[:, None]
        drawn = np.bitwise_count(below.view(np.uint64)).sum(1, dtype=np.int64)
        steps.append((active, pieces[at, drawn]))
        count[active] += 1
        left = left - drawn - 1
        more = left > 0
        active, segment, left, state = active[more], segment[more], left[more], state[more]
    last = np.cumsum(count)
    out = np.empty(int(last[-1]), np.int32)
    for back, (which, piece) in enumerate(steps, 1):
        out[last[which] - back] = piece
    cuts = np.concatenate([[0], last])[np.cumsum(lengths)][:-1]
    return [_with_bytes(ids, vocabulary) for ids in np.split(out, cuts)]


def _with_bytes(ids: np.ndarray, vocabulary: Vocabulary) -> np.ndarray:
    """``ids`` with the bytes of the characters that have no piece."""
    if not len(ids) or ids.min() >= 0:
        return ids
    parts = [[i] if i >= 0 else vocabulary.byte_ids[list(chr(-i).encode("utf-8", "surrogatepass"))] for i in ids.tolist()]
    return np.fromiter(chain.from_iterable(parts), np.int32)


def _groups(sizes: Sequence[int], most_chars: int = 700_000) -> Iterator[slice]:
    """Runs of texts of these ``sizes`` that together hold about ``most_chars`` characters."""
    start = held = 0
    for i, size in enumerate(sizes, 1):
        held += size
        if held >= most_chars or i == len(sizes):
            yield slice(start, i)
            start, held = i, 0


def encode_column(text: Column, key: Column, model: str, alpha: float = 1.0) -> Column:
    """Sampled piece ids of ``text``, repeatable for the same text and ``key``; null for null."""
    with open(model, "rb") as file:
        proto = file.read()

    @F.pandas_udf(ArrayType(IntegerType()))
    def encode(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.Series]:
        vocabulary = Vocabulary(proto, alpha)
        for texts, seeds in batches:
            known, seeds, out = texts.fillna(""), seeds.to_numpy(np.int64), []
            for part in _groups(list(map(len, known))):
                out += sample_pieces(list(known.iloc[part]), seeds[part], vocabulary)
            yield pd.Series([None if missing else ids for ids, missing in zip(out, texts.isna(), strict=True)], dtype=object)

    return encode(text, F.xxhash64(key))


def decode_column(pieces: Column, model: str) -> Column:
    """The text that piece ids stand for; null for null."""
    with open(model, "rb") as file:
        proto = file.read()

    @F.pandas_udf(StringType())
    def decode(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        vocabulary = Vocabulary(proto)
        for batch in batches:
            yield batch.map(lambda ids: None if ids is None else vocabulary.text(ids))

    return decode(pieces)


def encode_documents(docs: DataFrame, model: str | None = None, alpha: float = 1.0, check: bool = False) -> DataFrame:
    """Add ``pieces`` and ``n_pieces`` to ``docs`` (doc_id, text), replacing columns of those names.

    The row key that seeds the draw is ``doc_id``, so equal texts of different
    documents are cut differently and a rerun cuts each text as before.  An empty text
    has no pieces; a null text has null.  With ``check`` the pieces are decoded at once,
    and ``lossless`` says whether that gives back the text.

    Rows go on as soon as their part of a batch is done, which bounds the memory.
    """
    with open(model or default_model(), "rb") as file:
        proto = file.read()
    added = {"pieces": ArrayType(IntegerType()), "n_pieces": IntegerType()} | ({"lossless": BooleanType()} if check else {})
    kept = docs.drop(*added)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = Vocabulary(proto, alpha)
        for batch in batches:
            seeds = batch.column(batch.num_columns - 1).to_numpy()
            column = batch.column(batch.schema.get_field_index("text"))
            for part in _groups(pc.fill_null(pc.utf8_length(column), 0).to_pylist()):
                rows = batch.slice(part.start, part.stop - part.start)
                own = column.slice(part.start, rows.num_rows)
                texts = [t or "" for t in own.to_pylist()]
                pieces = sample_pieces(texts, seeds[part], vocabulary)
                sizes = np.fromiter(map(len, pieces), np.int32, len(pieces))
                missing = own.is_null()
                values = pa.array(np.concatenate(pieces), pa.int32())
                ends = pa.array(np.concatenate([[0], np.cumsum(sizes)]), pa.int32())
                new = [pa.ListArray.from_arrays(ends, values, mask=missing), pc.if_else(missing, None, pa.array(sizes))]
                if check:
                    new.append(pa.array([vocabulary.text(ids) == text for ids, text in zip(pieces, texts, strict=True)]))
                columns = rows.columns[:-1] + new
                yield pa.RecordBatch.from_arrays(columns, [*rows.schema.names[:-1], *added])

    schema = StructType(kept.schema.fields)
    for name, kind in added.items():
        schema.add(name, kind)
    return kept.select("*", F.xxhash64("doc_id").alias("_seed")).mapInArrow(encode, schema)


def document_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Every stored document as sampled pieces, and whether they decode to its exact text."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    return encode_documents(docs, check=True).select("doc_id", "n_pieces", "pieces", "lossless")
