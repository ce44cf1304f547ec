"""Groups of words that are spelled almost alike.

Two words are near if one inserted, deleted or replaced character turns one into the
other.  One error can't touch both halves of a word, so a near word shares its first or
its last half.  The words are kept in sorted order, once as written and once reversed, cut
into blocks of bounded size, so that words with the same half stand together.  Each
block holds an FM-index of its words, laid end to end with delimiters between them.  A word
is sent to the blocks that can hold its half and is searched there from that half on: the
half must match exactly, and the rest may hold one error.  What matches is an interval of
ranks in the sorted suffixes.  As the half can be the first or the last one, the search
runs in both directions: words are indexed reversed where they share their beginning.
"""

from __future__ import annotations

import string
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from panelrank.session import materialize

#: Words that one index holds, and words searched at a time.
BLOCK, QUERIES = 20_000, 20_000
#: By how much more often a word must occur to be the form of a near one.
RATIO = 10
_NONE = np.empty(0, np.int64)


class WordIndex:
    """FM-index over distinct words in sorted order, with a delimiter in front of each."""

    def __init__(self, words: list[str]):
        text = _code_points("\0" + "\0".join(words))
        self.alphabet, codes = np.unique(text, return_inverse=True)
        self.size, self.words = len(text), len(words)
        rank, width = codes.astype(np.int64), 1
        while rank.max() + 1 < self.size:  # rotations ranked by twice as many characters each time
            rank = np.unique(rank * self.size + np.roll(rank, -width), return_inverse=True)[1]
            width *= 2
        self.before = np.roll(codes, 1)[np.argsort(rank)]
        self.steps = np.sort(self.before * self.size + np.arange(self.size))

    def codes(self, text: str) -> np.ndarray:
        """The characters of ``text`` as the index numbers them; unknown ones get a number of their own."""
        points = _code_points(text)
        at = np.minimum(np.searchsorted(self.alphabet, points), len(self.alphabet) - 1)
        return np.where(self.alphabet[at] == points, at, len(self.alphabet))

    def extended(self, low: np.ndarray, high: np.ndarray, code: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ranks of the suffixes that begin one character earlier, with ``code``."""
        return np.searchsorted(self.steps, code * self.size + low), np.searchsorted(self.steps, code * self.size + high)

    def characters(self, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Which characters stand before the suffixes of each interval: interval numbers and codes."""
        letters = len(self.alphabet)
        wide = np.flatnonzero(high - low > letters)
        narrow = np.flatnonzero(high - low <= letters)
        sizes = (high - low)[narrow]
        rows = np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes) + np.repeat(low[narrow], sizes)
        pairs = np.unique(np.repeat(narrow, sizes) * letters + self.before[rows])
        pairs = np.concatenate([pairs, (wide[:, None] * letters + np.arange(letters)).ravel()])
        return pairs // letters, pairs % letters


def _code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), np.uint32)


def near_words(index: WordIndex, words: list[str], exact: np.ndarray, longer: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of places in ``words`` and in the index whose words differ by one error.

    The last ``exact`` characters of each word match as they are.  ``longer`` says by how
    many characters the indexed word is longer: 1, 0 or -1.  No pair comes twice.
    """
    text = index.codes("\0" + "\0".join(words))
    ends = np.cumsum([len(w) + 1 for w in words])
    start = np.append(0, ends[:-1])  # the delimiter in front of each word
    query, at = np.arange(len(words)), ends - 1
    low, high = np.zeros(len(words), np.int64), np.full(len(words), index.words)
    for step in range(int(exact.max(initial=0))):
        going = np.flatnonzero(exact[query] > step)
        low[going], high[going] = index.extended(low[going], high[going], text[at[going]])
        at[going] -= 1
        alive = low < high
        query, at, low, high = query[alive], at[alive], low[alive], high[alive]

    erred = (_NONE, _NONE, _NONE, _NONE)
    found = []
    while len(query) or len(erred[0]):
        kind, inside = longer[query], at > start[query]
        # A character too many or too few counts at the far end of a row of equal ones.
        skipped = np.flatnonzero((kind < 0) & inside & (text[at] != text[at - 1]))
        open_ = np.flatnonzero((kind > 0) | ((kind == 0) & inside))
        row, code = index.characters(low[open_], high[open_])
        row = open_[row]
        other = (code > 0) & (code != text[at[row]])
        row, code = row[other], code[other]
        begin, end = index.extended(low[row], high[row], code)
        branches = [
            (query[skipped], at[skipped] - 1, low[skipped], high[skipped]),
            (query[row], at[row] - (kind[row] == 0), begin, end),
        ]
        held = [np.concatenate(parts) for parts in zip(erred, *branches, strict=True)]
        begin, end = index.extended(held[2], held[3], text[held[1]])
        whole = held[1] == start[held[0]]
        done = whole & (begin < end)
        found.append((held[0][done], begin[done]))
        alive = ~whole & (begin < end)
        erred = (held[0][alive], held[1][alive] - 1, begin[alive], end[alive])

        low, high = index.extended(low, high, text[at])
        alive = inside & (low < high)
        query, at, low, high = query[alive], at[alive] - 1, low[alive], high[alive]
    return tuple(np.concatenate(parts) for parts in zip(*found, strict=True)) if found else (_NONE, _NONE)


def _search(entries: pd.DataFrame, queries: pd.DataFrame) -> pd.DataFrame:
    """Per searched word of a block the number of near words there, and the most frequent; for ``applyInPandas``."""
    out = [pd.DataFrame({"word": [], "n_near": [], "n": [], "form": []})]
    for side, own in entries.groupby("side"):
        own = own.assign(word=own["word"] if side else own["word"].str[::-1]).sort_values("word", ignore_index=True)
        index, counts = WordIndex(list(own["word"])), own["n"].to_numpy()
        mine = queries[queries["side"] == side]
        for k in range(0, len(mine), QUERIES):
            part = mine.iloc[k : k + QUERIES]
            words = list(part["word"] if side else part["word"].str[::-1])
            sizes = np.fromiter(map(len, words), np.int64, len(words))
            exact = sizes - sizes // 2 if side else sizes // 2
            query, row = near_words(index, words, exact, part["longer"].to_numpy())
            pairs = pd.DataFrame({"query": query, "n": counts[row], "form": own["word"].to_numpy()[row]})
            if side:  # words that share their first half as well are found from there
                first = [words[q][: len(words[q]) // 2] for q in query]
                pairs = pairs[np.array([not f.startswith(h) for f, h in zip(pairs["form"], first, strict=True)], bool)]
            else:
                pairs["form"] = pairs["form"].str[::-1]
            pairs = pairs.sort_values(["query", "n", "form"], ascending=[True, False, True]).groupby("query")
            best = pairs.first().assign(n_near=pairs.size())
            out.append(best.assign(word=part["word"].to_numpy()[best.index]))
    return pd.concat(out)[["word", "n_near", "n", "form"]]


def _place(side: Column | int, size: Column, text: Column) -> Column:
    """Where a word stands in the sorted order of all blocks: by side, length and text."""
    return F.concat(F.lit(side).cast("string"), F.lpad(size.cast("string"), 9, "0"), text)


def near_word_counts(vocabulary: DataFrame, block: int = BLOCK) -> DataFrame:
    """``word, n_near, n, form`` for the words of ``vocabulary`` (word, n) that have near ones.

    ``n_near`` is their number, ``form`` the most frequent of them (of equally frequent
    ones the smallest) and ``n`` its count.
    """
    size = F.length("word")
    blocks = max(1, -(-2 * vocabulary.count() // block))
    sides = F.explode(F.array(F.struct(F.lit(0).alias("side"), F.col("word").alias("text")), F.struct(F.lit(1).alias("side"), F.reverse("word").alias("text"))))
    entries = vocabulary.select("word", "n", sides.alias("s")).select("word", "n", "s.side", _place(F.col("s.side"), size, F.col("s.text")).alias("place"))
    entries = materialize(entries.repartitionByRange(blocks, "place").withColumn("block", F.spark_partition_id()), "word_blocks")
    # One short text per block, whatever the number of words in it.
    limits = entries.groupBy("block").agg(F.min("place").alias("place")).orderBy("place").collect()
    starts, numbers = [r["place"] for r in limits], np.array([r["block"] for r in limits])

    @F.pandas_udf("array<int>")
    def reached(halves: Iterator[pd.Series]) -> Iterator[pd.Series]:
        begins = np.array(starts, dtype=object)
        for half in halves:
            low = np.searchsorted(begins, half.to_numpy(), "right") - 1
            high = np.searchsorted(begins, (half + "\U0010ffff").to_numpy(), "right")
            yield pd.Series([numbers[max(a, 0) : b] for a, b in zip(low, high, strict=True)])

    aims = F.explode(F.array(*[F.struct(F.lit(s).alias("side"), F.lit(d).alias("longer")) for s in (0, 1) for d in (-1, 0, 1)]))
    aimed = vocabulary.select("word", aims.alias("aim")).select("word", "aim.*")
    half = F.when(F.col("side") == 0, F.substring("word", F.lit(1), F.floor(size / 2).cast("int"))).otherwise(
        F.substring(F.reverse("word"), F.lit(1), (size - F.floor(size / 2)).cast("int"))
    )
    queries = aimed.withColumn("block", F.explode(reached(_place(F.col("side"), size + F.col("longer"), half))))
    found = entries.groupBy("block").cogroup(queries.groupBy("block")).applyInPandas(_search, "word string, n_near long, n long, form string")
    best = F.min(F.struct((-F.col("n")).alias("less"), "form"))
    return found.groupBy("word").agg(F.sum("n_near").alias("n_near"), best.alias("b")).select(
        "word", "n_near", (-F.col("b.less")).alias("n"), F.col("b.form").alias("form")
    )


def _roots(forms: DataFrame) -> DataFrame:
    """``word, root``: the last form on each word's way from form to form.

    A form is always more frequent than its word, so no way leads back, and each round
    doubles the steps taken.
    """
    roots = materialize(forms.select("word", F.col("form").alias("root")), "roots")
    while True:
        onward = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        further = materialize(roots.join(onward, "root", "left").select("word", F.coalesce("next", "root").alias("root"), "next"), "roots")
        if further.where("next is not null").isEmpty():
            return roots
        roots = further.drop("next")


def spelling_variants(words: DataFrame, least_chars: int = 7, least_count: int = 2, ratio: int = RATIO) -> DataFrame:
    """Group the words of ``words`` (a row per occurrence, ``word``) with their usual spelling.

    Words under ``least_chars`` characters or ``least_count`` occurrences are left out.
    The form of a word is its most frequent near word (of equally frequent ones the
    smallest), if that occurs at least ``ratio`` (2 or more) times as often.

    Returns one row per word: ``word``, ``form`` (null if it has none), ``root`` (where
    the forms lead in the end; the word itself if it has no form), ``n``, ``n_near`` and
    ``form_n``, the counts of its occurrences, of its near words and of its form's
    occurrences.  Null words are left out.
    """
    vocabulary = words.where(F.length("word") >= least_chars).groupBy("word").agg(F.count("*").alias("n"))
    vocabulary = materialize(vocabulary.where(F.col("n") >= least_count), "vocabulary")
    near = near_word_counts(vocabulary).withColumnRenamed("n", "form_n")
    usual = F.col("form_n") >= ratio * F.col("n")
    judged = vocabulary.join(near, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(usual, F.col("form")).alias("form"), F.when(usual, F.col("form_n")).alias("form_n")
    )
    judged = materialize(judged, "forms")
    roots = _roots(judged.where("form is not null"))
    return judged.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")


def text_words(docs: DataFrame, least_chars: int = 7) -> DataFrame:
    """``doc_id, word``: the words of ``docs`` (doc_id, text) with ``least_chars`` characters or more.

    A word is a run of Latin letters (A to Z and U+00C0 to U+00FF); only A to Z are lower-cased.
    """
    runs = F.filter(F.split("text", "[^A-Za-zÀ-ÿ]+"), lambda w: F.length(w) >= least_chars)
    return docs.select("doc_id", F.explode(runs).alias("word")).withColumn("word", F.translate("word", string.ascii_uppercase, string.ascii_lowercase))


def document_spellings(spark: SparkSession, folder: str) -> DataFrame:
    """Spelling variants among the words of all stored documents."""
    return spelling_variants(text_words(spark.read.parquet(f"{folder}/documents.parquet")))
