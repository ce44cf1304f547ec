"""Removal of lines that repeat, exactly or nearly, within and across documents.

Each line gets a MinHash signature of its character shingles.  Lines that agree in a
band of the signature are candidates; their exact Jaccard similarity decides.  Linked
lines form components, and one line of each stays.

Everything runs as DataFrame operations.  Members of a band are compared with its
smallest and largest member first, and with each other only where that leaves them in
different components: then with some leaders, which link most of a large group, and last
all that are still apart.  Sketches of the shingle sets rule out most pairs that are not
similar inside the joins, before texts are fetched.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from panelrank.llm.components import connected_components
from panelrank.llm.expressions import let, upto
from panelrank.session import materialize

SHINGLE = 8
MINIMA = 12
#: Shingles hashed in one row.
ABREAST = 4
#: Members of a crowded band that the others are compared with before all that are still apart.
LEADERS = 12
#: 64-bit integers of the sketch that stands for a line's shingles; a power of two.
WORDS = 16
#: Which minima make up each band.  No two bands share more than one.
BANDS = ((0, 1, 2), (3, 4, 5), (6, 7, 8), (9, 10, 11), (0, 3, 6), (1, 4, 9), (2, 7, 10), (5, 8, 11))


def _lines(docs: DataFrame) -> DataFrame:
    """``doc_id, text_hash, place, id, line`` of all lines."""
    rows = docs.select("doc_id", F.xxhash64("text").alias("text_hash"), F.posexplode(F.split("text", "\n")).alias("place", "line"))
    return rows.withColumn("id", F.xxhash64("line"))


def _shingles(lines: DataFrame) -> DataFrame:
    """``id, last, h0, h1, ...``: the shingle hashes of each line, ``ABREAST`` in a row.

    The last row of a line repeats its last shingle where fewer are left.  ``last`` is the
    place of the last shingle, counted in bytes from 1.
    """
    rows = lines.select("id", F.encode("line", "UTF-16BE").alias("chars"))  # two bytes each, so that cutting is quick
    rows = rows.withColumn("last", F.expr(f"greatest(octet_length(chars) - {2 * SHINGLE - 1}, 1)"))
    rows = rows.select("id", "chars", "last", F.explode(F.expr(f"sequence(1, last, {2 * ABREAST})")).alias("at"))
    hashes = [F.expr(f"xxhash64(substring(chars, least(at + {2 * k}, last), {2 * SHINGLE}))").alias(f"h{k}") for k in range(ABREAST)]
    return rows.select("id", "last", *hashes)


def _spread(count: int) -> list[int]:
    """Points spread over the 64-bit integers."""
    return [((k << 60) + (1 << 63)) % (1 << 64) - (1 << 63) for k in range(count)]


def _bands(lines: DataFrame) -> DataFrame:
    """``id, band``: the bands of each distinct line's signature.

    A minimum is the shingle hash closest to one of ``MINIMA`` spread points, in the
    order given by XOR.  All shingles count, so that lines of few distinct ones, such as
    a phrase written many times over, have a signature as well.
    """
    minima = [
        F.min(F.least(*[F.col(f"h{n}").bitwiseXOR(F.lit(p)) for n in range(ABREAST)])).alias(f"m{k}") for k, p in enumerate(_spread(MINIMA))
    ]
    minima = _shingles(lines).groupBy("id").agg(*minima)
    return minima.select("id", F.explode(F.array(*[F.xxhash64(F.lit(b), *[f"m{k}" for k in own]) for b, own in enumerate(BANDS)])).alias("band"))


def _sketches(texts: DataFrame) -> DataFrame:
    """``id, size, bits``: how many shingles each line has, repeated ones included, and ``WORDS``
    integers in which each shingle sets one bit."""

    def bits(word: int) -> Column:
        own = [f"if(((h{n} >> 6) & {WORDS - 1}) = {word}, shiftleft(1L, CAST(h{n} & 63 AS INT)), 0L)" for n in range(ABREAST)]
        return F.bit_or(F.expr(" | ".join(own))).alias(f"w{word}")

    made = _shingles(texts).groupBy("id").agg(F.max("last").alias("last"), *map(bits, range(WORDS)))
    return made.select("id", F.expr("(last + 1) div 2").cast("int").alias("size"), F.array(*[f"w{k}" for k in range(WORDS)]).alias("bits"))


def _fine_sketches(texts: DataFrame) -> DataFrame:
    """Like ``_sketches``, but ``size`` leaves repeated shingles out, and each shingle flips its bit.

    Bits seldom hide each other so, which rules out more pairs, but a line's repeated
    shingles have to be found first.
    """
    shingles = texts.select("id", F.explode(F.array_distinct(_hashes(F.col("line")))).alias("h"))
    flips = shingles.selectExpr("id", f"(h >> 6) & {WORDS - 1} AS word", "shiftleft(1L, CAST(h & 63 AS INT)) AS bit")
    bits = [F.bit_xor(F.when(F.col("word") == k, F.col("bit")).otherwise(0)).alias(f"w{k}") for k in range(WORDS)]
    flipped = flips.groupBy("id").agg(F.count("*").cast("int").alias("size"), *bits)
    return flipped.select("id", "size", F.array(*[f"w{k}" for k in range(WORDS)]).alias("bits"))


def _can_be_similar(threshold: float) -> Column:
    """Whether the sizes and bits of two lines leave it open that they are similar.

    Each bit that differs is due to a shingle that the other line lacks, so the differing
    bits never outnumber the differing shingles.
    """
    differ = sum((F.bit_count(F.col("bits_a")[k].bitwiseXOR(F.col("bits_b")[k])) for k in range(WORDS)), F.lit(0))
    return differ <= (1 - threshold) / (1 + threshold) * (F.col("size_a") + F.col("size_b")) + 1e-6


def _hashes(line: Column) -> Column:
    """The shingle hashes of a line as an array."""

    def hashes(chars: Column) -> Column:
        starts = F.sequence(F.lit(1), F.greatest(F.octet_length(chars) - (2 * SHINGLE - 1), F.lit(1)), F.lit(2))
        return F.transform(starts, lambda at: F.xxhash64(F.substring(chars, at, F.lit(2 * SHINGLE))))

    return let(F.encode(line, "UTF-16BE"), hashes)


def _similar(pairs: DataFrame, texts: DataFrame, threshold: float) -> DataFrame:
    """The ``pairs`` (a, b) whose lines in ``texts`` (id, line) are similar enough."""
    for side in "ab":
        pairs = pairs.join(texts.select(F.col("id").alias(side), F.col("line").alias(f"line_{side}")), side)

    pairs = pairs.select("a", "b", _hashes(F.col("line_a")).alias("hashes_a"), _hashes(F.col("line_b")).alias("hashes_b"))
    common = F.size(F.array_intersect("hashes_a", "hashes_b"))
    most = F.size("hashes_a") + F.size("hashes_b") - common  # the union has no more; it is made only where this leaves it open
    enough = (common >= threshold * most) | (common >= threshold * F.size(F.array_union("hashes_a", "hashes_b")))
    # Written before they are filtered, so that the shingles of a pair are hashed only once.
    return materialize(pairs.select("a", "b", enough.alias("similar")), "line_links").where("similar").select("a", "b")


def line_groups(docs: DataFrame, threshold: float = 0.8, least_chars: int = 20) -> DataFrame:
    """``id, component`` of the lines that are similar to another, different line.

    ``id`` is ``xxhash64`` of the line.  Lines under ``least_chars`` characters are left out.
    """
    lines = _lines(docs).where(F.length("line") >= least_chars)
    bands = _bands(lines).repartition("band")  # one shuffle serves the grouping and the join
    crowds = bands.groupBy("band").agg(F.min("id").alias("first"), F.max("id").alias("last"), F.count("*").alias("n")).where("n > 1")
    members = materialize(bands.join(crowds.hint("shuffle_hash"), "band"), "line_members")
    texts = lines.select("id", "line").join(members.select("id").distinct().hint("shuffle_hash"), "id", "left_semi").dropDuplicates(["id"])
    texts = materialize(texts, "line_texts")
    quick = materialize(_sketches(texts), "line_sketches")

    def side(rows: DataFrame, name: str) -> DataFrame:
        return rows.withColumnsRenamed({"id": name} | {c: f"{c}_{name}" for c in rows.columns if c not in ("id", "band")})

    def linked(pairs: DataFrame, sketches: DataFrame) -> DataFrame:
        """The similar ones of ``pairs`` (a, b), each looked at once."""
        pairs = pairs.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).where("a < b").distinct()
        pairs = pairs.join(side(sketches, "a"), "a").join(side(sketches, "b"), "b").where(_can_be_similar(threshold))
        return _similar(pairs.select("a", "b"), texts, threshold)

    def with_more(joined: DataFrame, links: DataFrame) -> DataFrame:
        if links.isEmpty():
            return joined
        return connected_components(links.unionByName(joined.select(F.col("node").alias("a"), F.col("component").alias("b"))))

    def apart(rows: DataFrame, joined: DataFrame) -> DataFrame:
        """``band, id, component`` of the ``rows`` in bands with more than one component."""
        rows = rows.select("band", "id").join(joined.withColumnRenamed("node", "id"), "id", "left")
        rows = materialize(rows.select("band", "id", F.coalesce("component", "id").alias("component")), "line_components")
        split = rows.groupBy("band").agg(F.min("component").alias("x"), F.max("component").alias("y")).where("x < y")
        return rows.join(split.select("band"), "band", "left_semi")

    joined = connected_components(linked(members.select(F.col("id").alias("a"), F.explode(F.array("first", "last")).alias("b")), quick))

    rows = materialize(apart(members.where("n > 3 and id <> first and id <> last"), joined), "line_members")
    fine = texts.join(rows.select("id").distinct().hint("shuffle_hash"), "id", "left_semi")
    fine = materialize(_fine_sketches(fine), "line_sketches")
    nearest = [F.min(F.col("id").bitwiseXOR(F.lit(p))).bitwiseXOR(F.lit(p)) for p in _spread(LEADERS)]
    leaders = rows.groupBy("band").agg(F.array_distinct(F.array(*nearest)).alias("ids")).select("band", F.explode("ids").alias("id"))
    leaders = materialize(rows.join(leaders, ["band", "id"], "left_semi"), "line_leaders")
    joined = with_more(joined, linked(side(rows, "a").join(side(leaders, "b"), "band").where("component_a <> component_b"), fine))

    rows = apart(rows.join(leaders, ["band", "id"], "left_anti"), joined).join(fine, "id")
    rest = side(rows, "a").join(side(rows, "b"), "band").where("a < b and component_a <> component_b").where(_can_be_similar(threshold))
    return with_more(joined, _similar(rest.select("a", "b").distinct(), texts, threshold)).withColumnRenamed("node", "id")


def remove_repeated_lines(docs: DataFrame, threshold: float = 0.8, least_chars: int = 20) -> DataFrame:
    """``docs`` (doc_id, text and others) without repeated lines, and their number as ``removed_lines``.

    Lines are repeated if they are equal or if the Jaccard similarity of their sets of
    8-character shingles is at least ``threshold``, directly or through other lines.  Of
    such lines the first stays, by doc_id and place; a null doc_id comes first.  Lines
    under ``least_chars`` characters are repeated only if they are equal, since a single
    character can change what they say.  Those of them without a letter or digit, such as
    blank lines and list marks, always stay.

    Returns every row of ``docs``; one whose lines all go has an empty text.  Rows that
    repeat a doc_id with its text are treated alike.  A null text stays null.
    """
    groups = line_groups(docs, threshold, least_chars)
    judged = (F.length("line") >= least_chars) | F.col("line").rlike(r"[\p{L}\p{N}]")
    places = _lines(docs).where(judged).select("doc_id", "text_hash", "place", "id").join(groups.hint("shuffle_hash"), "id", "left")
    places = places.select(F.struct("doc_id", "text_hash", "place").alias("at"), F.coalesce("component", "id").alias("group"))
    firsts = places.groupBy("group").agg(F.min("at").alias("first"), F.count("*").alias("n")).where("n > 1").drop("n")
    removed = places.join(firsts.hint("shuffle_hash"), "group").where("at <> first").groupBy("at.doc_id", "at.text_hash").agg(F.collect_set("at.place").alias("gone"))
    removed = removed.select(F.col("doc_id").alias("_id"), F.col("text_hash").alias("_hash"), "gone")

    rows = docs.select(F.struct("*").alias("row"), F.col("doc_id").alias("id"), F.xxhash64("text").alias("hash"))
    rows = rows.join(removed, F.col("id").eqNullSafe(F.col("_id")) & (F.col("hash") == F.col("_hash")), "left")

    def kept(lines: Column) -> Column:
        left = F.array_except(upto(F.size(lines)), F.col("gone"))
        return F.array_join(F.transform(left, lambda i: F.get(lines, i)), "\n")

    text = F.when(F.col("gone").isNull(), F.col("row.text")).otherwise(let(F.split("row.text", "\n"), kept))
    columns = [text.alias(c) if c == "text" else F.col("row")[c].alias(c) for c in docs.columns if c != "removed_lines"]
    return rows.select(*columns, F.coalesce(F.size("gone"), F.lit(0)).alias("removed_lines"))


def deduplicated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """All stored documents without repeated lines."""
    return remove_repeated_lines(spark.read.parquet(f"{folder}/documents.parquet"))
