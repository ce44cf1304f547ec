"""Personal data in texts: exact base patterns, and more candidates judged by boosted trees.

Generators propose overlapping spans that look like addresses or numbers.  Gradient
boosted trees score each by its format and its context; spans over a calibrated
threshold are redacted beside those of the base patterns.

The trees learn from the corpus.  Base spans written in other forms, in the place where
they stand, are positive examples: without a plus sign, with other separators, or with
``[at]`` and ``[dot]``.  Candidates that no base span overlaps are negative ones, unless they
pass the check of card numbers, and so are card numbers with a wrong last digit.  A part
of the texts is held back from learning, and the threshold is set on it.

Everything runs as DataFrame operations.  Texts without a digit or ``@`` are passed by.
"""

from __future__ import annotations

from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from panelrank.llm.expressions import let
from panelrank.session import materialize

#: Base patterns by kind, in the order in which equal starts are listed.  ``\\G`` and the
#: lookbehinds only spare the search from trying every place within a run again.
BASE = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?:\G|(?<![0-9]))[0-9]++(?:\.[0-9]++){3}",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
#: Wider patterns, whose spans the trees judge.
WIDE = {
    "email": r"(?<![\w.%+-])[\w.%+-]{1,64}+ ?(?:@|[(\[]at[)\]]) ?[\w-]{1,63}+(?: ?(?:\.|[(\[]dot[)\]]) ?[\w-]{2,63}+){1,8}+",
    "number": r"(?<![\w.])[+(]?[0-9](?:[\x20()./-]{0,2}+[0-9]){6,18}+(?!\w)",
}
#: Other forms of the base kinds, as replacements made one after the other; a span takes one of its kind's forms.
FORMS = {
    "email": (
        ((r"\.(?=[^@]*$)", " [dot] "), ("@", " [at] ")),
        ((r"\.(?=[^@]*$)", "(dot)"), ("@", "(at)")),
        (("@", " (at) "),),
        (("@", " @ "),),
    ),
    "card": (
        (("[ -]", ""),),
        (("[ -]", ""), (r"([0-9]{4})(?=[0-9])", "$1.")),
        (("[ -]", ""), (r"([0-9]{4})(?=[0-9])", "$1/")),
        (("[ -]", ""), (r"([0-9]{4})(?=[0-9])", "$1 - ")),
    ),
    "phone": (
        ((r"^\+", ""),),
        ((r"^\+", "00"),),
        ((r"^\+", ""), ("[ ().-]+", "/")),
        ((r"^\+[0-9]{1,2}[ .-]*\(?([0-9]{2,4})\)?[ .-]*", "(0$1) "),),
        ((r"^\+[0-9]{1,2}[ .-]*\(?([0-9]{2,4})\)?[ .-]*", "0$1-"),),
    ),
}
_FOUND = "array<struct<start:int,match:string>>"
_SPANS = "array<struct<start:int,kind:int,end:int>>"
FEATURES = ("digits", "length", "groups", "others", "plus", "at", "dots", "digit_share", "spaces_around", "digits_near", "leading_zero", "card_check")
#: Rows of distinct features that one task reads while the trees grow.
KINDS_A_TASK = 100_000
_MARK = "\x01"
_AT = r"@|[(\[]at[)\]]"


def _sums(sizes: Column, first: Column) -> Column:
    """``first`` and the running sums from it, one more than there are ``sizes``."""
    return F.aggregate(sizes, F.array(first), lambda seen, n: F.concat(seen, F.array(F.element_at(seen, -1) + n)))


def _starts(sizes: Column) -> Column:
    """Where each part begins, if parts of these ``sizes`` follow each other.

    Each step of a running sum copies the array so far.  So the sums run over blocks as long
    as there are blocks, which keeps a text of a million parts quick.
    """

    def by_block(blocks: Column) -> Column:
        firsts = _sums(F.transform(blocks, lambda b: F.aggregate(b, F.lit(0), lambda a, n: a + n)), F.lit(0))
        return let(firsts, lambda at: F.flatten(F.transform(blocks, lambda b, i: F.slice(_sums(b, F.get(at, i)), 1, F.size(b)))))

    def blocks(parts: Column) -> Column:
        length = F.ceil(F.sqrt(F.size(parts))).cast("int")
        return F.transform(F.sequence(F.lit(1), F.size(parts), length), lambda at: F.slice(parts, at, length))

    return let(sizes, lambda parts: let(blocks(parts), by_block))


def _matches(text: Column, pattern: str) -> Column:
    """``struct(start, match)`` of the leftmost matches that don't overlap, in code points."""
    clean = F.translate(text, _MARK, "\x02")  # neither character can be part of a match
    parts = F.split(F.regexp_replace(clean, f"({pattern})", f"{_MARK}$1{_MARK}"), _MARK)

    def located(p: Column) -> Column:
        spans = let(_starts(F.transform(p, F.length)), lambda at: F.transform(p, lambda part, i: F.struct(F.get(at, i).alias("start"), part.alias("match"))))
        return F.filter(spans, lambda _, i: i % 2 == 1).cast(_FOUND)

    return let(parts, located)


def _digits(match: Column) -> Column:
    return F.regexp_replace(match, "[^0-9]", "")


def _is_card(match: Column) -> Column:
    digits = _digits(match)
    return F.length(digits).between(12, 19) & F.call_function("luhn_check", digits)


def _passes(kind: str, match: Column) -> Column:
    """Whether a match of a base pattern also passes its check."""
    digits = _digits(match)
    if kind == "ip":
        return F.forall(F.split(match, r"\."), lambda part: part.cast("double") <= 255)
    if kind == "card":
        return _is_card(match)
    if kind == "phone":
        return F.length(digits).between(9, 15)
    return F.lit(True)


def _spans_of(text: Column, place: int, kind: str, pattern: str) -> Column:
    needed = {"email": text.contains("@"), "phone": text.contains("+")}.get(kind, text.rlike("[0-9]"))
    good = F.filter(_matches(text, pattern), lambda s: _passes(kind, s["match"]))
    spans = F.transform(good, lambda s: F.struct(s["start"], F.lit(place), s["start"] + F.length(s["match"])))
    return F.when(needed, spans.cast(_SPANS)).otherwise(F.array().cast(_SPANS))


def base_spans(text: Column) -> Column:
    """The spans of the base patterns that pass their checks: ``start, kind, end``, sorted; ``kind`` is a place in ``BASE``."""
    found = [_spans_of(text, place, kind, pattern) for place, (kind, pattern) in enumerate(BASE.items())]
    return F.coalesce(F.array_sort(F.concat(*found)), F.array().cast(_SPANS))


def _features(match: Column, context: Column) -> dict[str, Column]:
    """Format of a span, and what stands around it."""
    digits = F.length(_digits(match))
    values = (
        digits,
        F.length(match),
        F.size(F.split(match, r"[^\w]+")),
        F.length(F.regexp_replace(match, r"\w", "")),
        match.startswith("+"),
        match.rlike(_AT),
        F.length(F.regexp_replace(match, r"[^.]", "")),
        digits / F.length(match),
        F.length(F.regexp_replace(context, r"\S", "")),
        F.length(_digits(context)) - digits,
        match.rlike(r"^\(?0"),
        _is_card(match),
    )
    return {name: value.cast("double") for name, value in zip(FEATURES, values, strict=True)}


def _rewritten(match: Column, kind: Column, choice: Column) -> Column:
    """A base span in another form of its kind; null if the kind has none."""
    out = F.lit(None).cast("string")
    for place, name in enumerate(BASE):
        for n, steps in enumerate(FORMS.get(name, ())):
            form = match
            for pattern, other in steps:
                form = F.regexp_replace(form, pattern, other)
            out = F.when((kind == place) & (F.pmod(choice, F.lit(len(FORMS[name]))) == n), form).otherwise(out)
    return out


def candidates(docs: DataFrame) -> DataFrame:
    """The spans that the wide patterns propose in ``docs`` (text) beside the base spans, with their features.

    ``kind`` is the base kind that a span resembles.  Rows with an ``example`` are no spans
    of the text but base spans in another form that the wide patterns propose too: 1 as
    they are, 0 with a wrong last digit.
    """
    text = F.col("text")
    wide = []
    for kind, pattern in WIDE.items():
        needed = text.rlike(_AT) if kind == "email" else text.rlike("[0-9]")
        wide.append(F.when(needed, _matches(text, pattern)).otherwise(F.array().cast(_FOUND)))
    rows = docs.where(text.rlike(rf"[0-9]|{_AT}")).select("text", F.xxhash64("text").alias("text_hash")).dropDuplicates(["text_hash"])
    rows = rows.select("text", "text_hash", base_spans(text).alias("base"), F.concat(*wide).alias("wide"))

    def beside(x: Column) -> Column:
        return ~F.exists("base", lambda s: (s["start"] < x["start"] + F.length(x["match"])) & (s["end"] > x["start"]))

    proposed = F.transform(F.filter("wide", beside), lambda x: F.struct(x["start"], (x["start"] + F.length(x["match"])).alias("end"), F.lit(None).cast("int").alias("origin"), F.lit(None).cast("double").alias("example")))
    cards = F.filter("base", lambda s: s["kind"] == list(BASE).index("card"))

    def examples(spans: Column, value: float) -> Column:
        return F.transform(spans, lambda s: F.struct(s["start"], s["end"], s["kind"].alias("origin"), F.lit(value).alias("example")))

    rows = rows.select("text", "text_hash", F.explode(F.concat(proposed, examples(F.col("base"), 1.0), examples(cards, 0.0))).alias("x")).select("text", "text_hash", "x.*")

    start, end, origin = F.col("start"), F.col("end"), F.col("origin")
    written = text.substr(start + 1, end - start)
    other_digit = F.translate(F.right(written, F.lit(1)), "0123456789", "1234567890")
    written = F.when(F.col("example") == 0, F.concat(text.substr(start + 1, end - start - 1), other_digit)).otherwise(written)
    rows = rows.select(
        "text_hash",
        "start",
        "end",
        "example",
        F.when(origin.isNull(), written).otherwise(_rewritten(written, origin, F.xxhash64("text_hash", "start"))).alias("match"),
        text.substr(F.greatest(start - 15, F.lit(1)), F.least(start, F.lit(16))).alias("before"),
        text.substr(end + 1, F.lit(16)).alias("after"),
    )
    match = F.col("match")
    rows = rows.where(F.col("example").isNull() | match.rlike("|".join(f"^(?:{pattern})$" for pattern in WIDE.values())))
    kind = F.when(match.rlike("[A-Za-z@]"), 0).when(match.rlike(r"^[0-9]+(\.[0-9]+){3}$") & ~_is_card(match), 1).when(_is_card(match), 2).otherwise(3)
    features = _features(match, F.concat("before", "match", "after"))
    return rows.select("text_hash", "start", kind.alias("kind"), "end", "example", *[c.alias(n) for n, c in features.items()])


def _scored(trees: GBTClassificationModel, spans: DataFrame) -> DataFrame:
    """``spans`` with the chance that the trees give each, as ``chance``."""
    rows = trees.transform(VectorAssembler(inputCols=list(FEATURES), outputCol="features").transform(spans))
    return rows.withColumn("chance", vector_to_array("probability")[1])


def fit_trees(spans: DataFrame) -> tuple[GBTClassificationModel, float] | None:
    """Boosted trees that tell rewritten base spans from other candidates, and their threshold.

    They learn from all candidates, but for those of a quarter of the texts, which are held
    back.  The threshold is where the share of rewritten spans that pass exceeds that of the
    others the most on them.  Personal data among the others lowers that difference alike at
    each threshold, so it doesn't move the best one.

    Candidates with the same features are one row with their number as its weight, so the
    trees read far fewer rows than there are candidates.

    None if the candidates of either part are all of one kind.
    """
    rows = spans.select(
        F.coalesce("example", F.when(F.col("card_check") == 0, 0.0)).alias("label"),
        *FEATURES,
        (F.pmod(F.xxhash64("text_hash"), F.lit(4)) == 0).alias("held_back"),
    )
    kinds = rows.where("label is not null").groupBy("label", "held_back", *FEATURES).agg(F.count("*").cast("double").alias("n"))
    kinds = materialize(kinds, "span_kinds")
    if kinds.select("label", "held_back").distinct().count() < 4:
        return None
    known = VectorAssembler(inputCols=list(FEATURES), outputCol="features").transform(kinds.where("not held_back"))
    # Few partitions in a fixed order: sums of fractions, and so the trees, don't change from run to run.
    known = known.coalesce(1 + known.count() // KINDS_A_TASK).sortWithinPartitions("label", *FEATURES)
    trees = GBTClassifier(maxIter=8, maxDepth=4, seed=1, weightCol="n").fit(known.select("label", "features", "n"))

    steps = _scored(trees, kinds.where("held_back")).groupBy(F.floor(F.col("chance") * 1000).alias("step"))
    steps = steps.agg(F.sum(F.col("n") * F.col("label")).alias("rewritten"), F.sum(F.col("n") * (1 - F.col("label"))).alias("others")).orderBy(F.desc("step")).collect()
    totals = [sum(r[name] for r in steps) for name in ("rewritten", "others")]
    best, threshold, passed = 0.0, 1.0, [0.0, 0.0]
    for r in steps:
        passed = [passed[0] + r.rewritten, passed[1] + r.others]
        ahead = passed[0] / totals[0] - passed[1] / totals[1]
        if ahead > best:
            best, threshold = ahead, r.step / 1000
    return trees, threshold


def _listed(spans: Column) -> Column:
    """Spans as ``kind:start:end``, joined by commas."""
    names = F.array(*map(F.lit, BASE))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"].cast("string"), s["end"].cast("string"))), ",")


def find_personal_data(docs: DataFrame) -> DataFrame:
    """Personal data in every row of ``docs`` (doc_id, text).

    Returns ``doc_id``, the number of base spans of each kind, ``base`` (the base spans as
    ``kind:start:end``, in code points, joined by commas) and ``spans`` (those and the
    candidates to which the trees give a chance of at least their threshold).  A null text
    counts as an empty one.
    """
    spans = materialize(candidates(docs), "span_candidates")
    learned = fit_trees(spans)
    added = spans.where("example is null")
    if learned is None:
        added = added.limit(0)
    else:
        trees, threshold = learned
        added = _scored(trees, added).where(F.col("chance") >= threshold)
    added = added.groupBy("text_hash").agg(F.collect_set(F.struct("start", "kind", "end")).alias("added"))
    rows = docs.select("doc_id", F.xxhash64("text").alias("text_hash"), base_spans(F.col("text")).alias("base")).join(added, "text_hash", "left")
    every = F.array_sort(F.array_union("base", F.coalesce("added", F.array().cast(_SPANS))))
    kinds = F.transform("base", lambda s: s["kind"])
    counts = [(F.size("base") - F.size(F.array_remove(kinds, n))).cast("long").alias(f"n_{k}") for n, k in enumerate(BASE)]
    return rows.select("doc_id", *counts, _listed(F.col("base")).alias("base"), _listed(every).alias("spans"))


def document_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in every stored document, with a digest of the base spans."""
    found = find_personal_data(spark.read.parquet(f"{folder}/documents.parquet"))
    return found.select("doc_id", *[f"n_{k}" for k in BASE], F.sha2(F.col("base").cast("binary"), 256).alias("base_sha256"), "spans")
