"""Text operators against brute-force versions and exact round trips.  All texts are made up."""

from __future__ import annotations

import base64
import hashlib
import os
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from panelrank.llm import compression_quality, decontamination, fuzzy_lines, main_text, near_duplicates, personal_data, piece_sampling, toxicity, url_filter, warc
from panelrank.llm.components import connected_components

PROSE = [" ".join(f"w{(k * 37 + i * i) % 997}" for i in range(90)) for k in range(6)]


def documents(spark, rows):
    """Documents with extra columns whose names the operators use inside."""
    return spark.createDataFrame(rows, "doc_id long, text string").withColumns({"id": F.lit("x"), "hash": F.lit(1), "words": F.lit("y"), "line": F.lit(None).cast("string")})


ODD = [(1, None), (2, ""), (3, "   \n \n"), (None, PROSE[0]), (4, PROSE[1]), (4, PROSE[1]), (5, "x" * 30_000), (6, "é😀梦▁\x00\x01 ok")]


def test_components_of_a_path_a_star_and_a_pair(spark):
    edges = [(i, i + 1) for i in range(1, 20)] + [(100, i) for i in range(101, 140)] + [(7, 7), (None, 3), (300, 200)]
    found = {r.node: r.component for r in connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert found == {i: 1 for i in range(1, 21)} | {i: 100 for i in range(100, 140)} | {200: 200, 300: 200}
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0


def test_blocks_reach_aliases_and_allow_rules_win(spark):
    head = "<html><head><LINK rel='canonical' href='{}'></head>"
    pages = [
        (1, "http://a.org/x", head.format("http://mid.org/")),
        (2, "http://mid.org/", '<meta http-equiv="refresh" content="0; url=http://s.example.com/en/q">'),
        (3, "http://b.org/x", head.format("//www.example.com/en/")),
        (4, "http://b.org/x#part", head.format("http://s.example.com/en/q2")),
        (5, "HTTP://WWW.Example.COM/en/?q", None),
        (6, None, None),
        (7, "no scheme", ""),
        (7, "http://c.org?x", ""),
    ]
    pages = spark.createDataFrame(pages, "page_id long, url string, html string")
    found = {(r.page_id, r.host): (r.rule, r.verdict) for r in url_filter.judge_urls(pages, url_filter.alias_links(pages)).collect()}
    assert found == {
        (1, "a.org"): (None, "block"),
        (2, "mid.org"): (None, "block"),
        (3, "b.org"): (None, "allow"),
        (4, "b.org"): (None, "allow"),
        (5, "www.example.com"): ("www.example.com/en/", "allow"),
        (6, ""): (None, "allow"),
        (7, ""): (None, "allow"),
        (7, "c.org"): (None, "allow"),
    }


def test_links_are_read_as_browsers_do(spark):
    link = '<link rel="canonical" href="{}">'
    pages = [
        ("http://a.org/x", link.format("/login?next=http://x.net/es/q")),
        ("http://b.org/x", link.format("http://c.org/?a=1&amp;b=2")),
        ("http://d.org/x", f"<!-- {link.format('http://x.net/es/')} --><!-- {link.format('http://x.net/fr/')}"),
        ("http://e.org/x", None),
    ]
    found = url_filter.alias_links(spark.createDataFrame(pages, "url string, html string")).collect()
    assert sorted(map(tuple, found)) == [("http://a.org/x", "http://a.org/login?next=http://x.net/es/q"), ("http://b.org/x", "http://c.org/?a=1&b=2")]


def test_main_text_leaves_out_everything_beside_the_article():
    long = "This is the text of a story that was told by one of the people who have seen it all, and it is long."
    page = f"""<html><head><title>t</title><script>var a = "</p>";</script></head><body class="has-sidebar"><header>Top</header>
    <nav><ul><li><a href="/">Home</a></li></ul></nav><div class="cookie-notice"><div>{long}</div></div>
    <article><h1>A &amp; B</h1><p>{long}<p>Short\n one&eacute;</p><ul><li><a href="/x">More stories like it</a></li></ul></article>
    <aside>{long}</aside><div id="comments"><article><p>{long}</p></article></div><footer>&copy; x</footer></body></html>"""
    assert main_text.extract_text(page) == f"A & B\n{long}\nShort oneé"
    assert main_text.extract_text(f"<div>{long}</div><p>and so on</p><div><a>link one</a></div>") == f"{long}\nand so on"
    assert [main_text.extract_text(x) for x in (None, "", "<p", "<script>x")] == [""] * 4


def test_containers_and_headers_of_an_article_stay():
    long = "This is the text of a story that was told by one of the people who have seen it all, and it is long."
    article = f'<article><header class="entry-header"><h1>Title</h1></header><p>{long}</p></article>'
    for start, end in (("<form action='/'>", "</form>"), ('<div class="content-sidebar-wrap"><div>x</div>', "</div>")):
        page = f'<div class="sidebar"><div>{long}</div></div>{start}{article}{end}<div class="comments"><article>{long}</article></div>'
        assert main_text.extract_text(page) == f"Title\n{long}"
    assert main_text.extract_text(f'<div class="share">{long}</div><p>{long}') == long


def test_line_dedup_keeps_the_first_of_equal_and_similar_lines(spark):
    edited = PROSE[0].replace("w37", "w38", 1)
    rows = ODD + [(10, f"{PROSE[2]}\n- a\n{edited}"), (11, f"{PROSE[2]}\n- a\nonly here, a line of its own"), (12, PROSE[2])]
    docs = documents(spark, rows)
    found = fuzzy_lines.remove_repeated_lines(docs)
    assert found.columns == [*docs.columns, "removed_lines"]
    texts = [(r.doc_id, r.text, r.removed_lines) for r in found.collect()]
    assert len(texts) == len(rows)
    assert {t for t in texts if t[2]} == {(10, f"{PROSE[2]}\n- a", 1), (11, "only here, a line of its own", 2), (12, "", 1)}
    assert fuzzy_lines.remove_repeated_lines(docs.limit(0)).count() == 0


def test_short_lines_go_only_as_exact_repeats(spark):
    rows = [(1, "Read more\n\n- \nPage 12 of 30"), (2, "Read more\n\n- \nPage 13 of 30\nRead more"), (3, "Ещё\nЕщё\n***")]
    found = fuzzy_lines.remove_repeated_lines(documents(spark, rows)).collect()
    assert {(r.doc_id, r.text, r.removed_lines) for r in found} == {(1, rows[0][1], 0), (2, "\n- \nPage 13 of 30", 2), (3, "Ещё\n***", 1)}


def test_repetitive_lines_are_compared_however_long(spark):
    phrases = [f"{w} and {w} again, " for w in ("tick", "seven", "rolling", "a", "northern")]
    rows = [(10 * k + n, p * (150 * n)) for k, p in enumerate(phrases) for n in (1, 2)]
    found = fuzzy_lines.remove_repeated_lines(documents(spark, rows)).collect()
    assert {r.doc_id: r.removed_lines for r in found} == {i: int(i % 10 == 2) for i, _ in rows}


def test_line_groups_match_all_pairs(spark):
    rng, lines = np.random.default_rng(12), []
    for k in range(6):  # families of a phrase with words changed more and more
        words = [f"{k}{a}" for a in rng.integers(100, 999, 30)]
        for _ in range(25):
            lines.append(" ".join(words))
            words = list(words)
            for at in rng.integers(0, 30, rng.integers(0, 3)):
                words[at] = str(rng.integers(100, 999))
    lines = sorted(set(lines))
    sets = [{line[i : i + 8] for i in range(len(line) - 7)} for line in lines]
    group = list(range(len(lines)))
    for i in range(len(lines)):
        for j in range(i):
            if len(sets[i] & sets[j]) >= 0.8 * len(sets[i] | sets[j]) and group[i] != group[j]:
                group = [group[j] if g == group[i] else g for g in group]
    docs = documents(spark, [(i, line) for i, line in enumerate(lines)])
    ids = {r.id: r.doc_id for r in docs.select("doc_id", F.xxhash64("text").alias("id")).collect()}
    found = {ids[r.id]: r.component for r in fuzzy_lines.line_groups(docs).collect()}
    members = [{i for i, g in enumerate(group) if g == k} for k in set(group)]
    grouped = {}
    for i, component in found.items():
        grouped.setdefault(component, set()).add(i)
    assert sorted(map(sorted, grouped.values())) == sorted(sorted(m) for m in members if len(m) > 1)


def test_long_lines_that_are_not_similar_are_seldom_compared(spark, monkeypatch):
    rng, compared = np.random.default_rng(3), []
    base = [str(w) for w in rng.integers(100_000, 999_999, 112)]  # three quarters of each line
    lines = [" ".join([*base, *map(str, rng.integers(100_000, 999_999, 38))]) for _ in range(40)]
    similar = fuzzy_lines._similar
    monkeypatch.setattr(fuzzy_lines, "_similar", lambda pairs, *rest: compared.append(pairs.count()) or similar(pairs, *rest))
    assert fuzzy_lines.line_groups(documents(spark, list(enumerate(lines)))).count() == 0
    assert sum(compared[1:]) == 0, compared


def test_large_groups_of_similar_lines_are_not_compared_pair_by_pair(spark, monkeypatch):
    rng, compared = np.random.default_rng(3), []
    base, lines = [str(w) for w in rng.integers(100, 999, 120)], []
    for _ in range(900):  # each has 3 of 40 changes; lines with one in common are similar
        changed = set(rng.choice(40, 3, replace=False))
        lines.append(" ".join("new" if at in {3 * c for c in changed} else w for at, w in enumerate(base)))
    similar = fuzzy_lines._similar
    monkeypatch.setattr(fuzzy_lines, "_similar", lambda pairs, *rest: compared.append(pairs.count()) or similar(pairs, *rest))
    found = fuzzy_lines.line_groups(documents(spark, list(enumerate(lines)))).collect()
    assert len(found) == len(set(lines)) and len({r.component for r in found}) == 1
    assert sum(compared) < 20 * len(lines), compared


def test_near_duplicates_match_all_pairs(spark):
    rng, rows = np.random.default_rng(3), list(ODD)
    for k, text in enumerate(PROSE[2:]):
        words = text.split()
        for copy in range(8):
            own = list(words)
            for at in rng.integers(0, len(words), copy // 2):
                own[at] = f"new{copy}"
            rows.append((100 + 10 * k + copy, " ".join(own)))
    sets = {i: {tuple((t or "").lower().split()[a : a + 5]) for a in range(max(1, len((t or "").split()) - 4))} for i, t in enumerate(r[1] for r in rows)}
    sets = {i: s - {()} for i, s in sets.items()}
    alike = {(i, j) for i in sets for j in sets if i != j and sets[i] and len(sets[i] & sets[j]) >= 0.8 * len(sets[i] | sets[j])}
    expected = sorted((r[0] or 0, sum(i == a for a, _ in alike)) for i, r in enumerate(rows))
    found = near_duplicates.near_duplicates(documents(spark, rows))
    assert sorted((r.doc_id or 0, r.n_links) for r in found.collect()) == expected
    kept = near_duplicates.drop_near_duplicates(documents(spark, rows)).collect()
    group = {i: min([i] + [j for a, j in alike if a == i]) for i in sets}
    while group != (group := {i: group[g] for i, g in group.items()}):
        pass
    groups = {}
    for i, j in alike:
        groups.setdefault(i, {i}).add(j)
    smallest = {i: min((rows[j][0] is None, rows[j][0] or 0) for j in own) for i, own in groups.items()}
    expected = sorted((r[0] or 0, smallest[i][1] if i in smallest else r[0] or 0) for i, r in enumerate(rows))
    assert sorted((r.doc_id or 0, r.group_id or 0) for r in found.collect()) == expected
    assert len(kept) <= len(rows) and {4, 1, 2, 3, 5, 6} <= {r.doc_id for r in kept} and sum(r.doc_id == 4 for r in kept) == 1


def test_large_groups_are_compared_block_by_block(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "BLOCK", 4)
    rows = [(i, PROSE[0] + f" tail{i}") for i in range(19)]
    found = near_duplicates.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {(r.group_id, r.n_links) for r in found} == {(0, 18)}


def test_benchmark_passages_match_a_word_by_word_search(spark):
    item = " ".join(f"i{k}" for k in range(14))
    items = [("a", item), ("b", "Two words"), ("c", None), ("d", "..."), ("a2", item.upper()), (None, "no name but nine words of its own here")]
    rows = ODD + [(23, "no name but nine words of its own here"), (20, f"x, {item[3:]} y"), (21, "so two-WORDS, two words"), (22, " ".join(item.split()[:9]))]
    found = decontamination.find_benchmark_passages(documents(spark, rows), spark.createDataFrame(items, "item_id string, text string"))
    hits = {r.doc_id: (r.n_words, r.n_hit, r["items"]) for r in found.collect() if r.contaminated}
    assert hits == {20: (15, 13, ["a", "a2"]), 21: (5, 4, ["b"]), 23: (9, 9, [])}
    assert found.count() == len(rows)


def test_passages_in_repetitive_texts_match_brute_force(spark, monkeypatch):
    rng = np.random.default_rng(9)

    def words(n, kinds):
        return [f"w{k}" for k in rng.integers(0, kinds, n)]

    items = {f"i{k}": words(rng.integers(3, 40), rng.choice([1, 2, 3, 50])) for k in range(30)}
    texts = {}
    for k in range(60):
        parts = [words(rng.integers(0, 15), rng.choice([1, 2, 3, 50])) for _ in range(4)]
        own = items[f"i{rng.integers(0, 30)}"]
        texts[k] = [w for part in (*parts[:2], own[rng.integers(0, 3) :], *parts[2:]) for w in part]
    expected = {}
    for k, text in texts.items():
        hit, found = set(), set()
        for name, item in items.items():
            n = min(10, len(item))
            windows = {tuple(item[i : i + n]) for i in range(len(item) - n + 1)}
            for i in range(len(text) - n + 1):
                if tuple(text[i : i + n]) in windows:
                    hit |= set(range(i, i + n))
                    found.add(name)
        expected[k] = (len(text), len(hit), sorted(found))
    docs = documents(spark, [(k, " ".join(t)) for k, t in texts.items()])
    benchmark = spark.createDataFrame([(k, ", ".join(t)) for k, t in items.items()], "item_id string, text string")
    for most in (1_000_000, 0):  # fingerprints sent to the texts, and the other way round
        monkeypatch.setattr(decontamination, "BROADCAST_ROWS", most)
        rows = decontamination.find_benchmark_passages(docs, benchmark).collect()
        assert {r.doc_id: (r.n_words, r.n_hit, r["items"]) for r in rows} == expected


def test_pieces_decode_to_the_exact_text_and_follow_the_key(spark):
    model = piece_sampling.default_model()
    docs = documents(spark, ODD + [(7, "understated conversations " * 50), (8, "understated conversations " * 50)])
    encoded = piece_sampling.encode_documents(docs).select("doc_id", "text", "pieces", piece_sampling.decode_column(F.col("pieces"), model).alias("back"))
    rows = encoded.collect()
    assert all(r.text == r.back for r in rows)
    again = {(r.doc_id, r.text): r.pieces for r in encoded.repartition(3, "text").collect()}
    assert all(again[r.doc_id, r.text] == r.pieces for r in rows)
    assert len({tuple(r.pieces) for r in rows if r.doc_id in (7, 8)}) == 2


def test_long_runs_of_rare_pieces_are_kept():
    with open(piece_sampling.default_model(), "rb") as file:
        vocabulary = piece_sampling.Vocabulary(file.read())
    texts = [hashlib.sha256(bytes([k])).hexdigest() * 2 for k in range(200)] + ["ßđłøþ" * 30, "0" * 500]
    pieces = piece_sampling.sample_pieces(texts, np.arange(len(texts)), vocabulary)
    assert [vocabulary.text(ids) for ids in pieces] == texts


def test_segmentations_are_drawn_in_proportion_to_their_weight():
    with open(piece_sampling.default_model(), "rb") as file:
        vocabulary = piece_sampling.Vocabulary(file.read())
    drawn = piece_sampling.sample_pieces(["the"] * 20_000, np.arange(20_000), vocabulary)
    weights = {t.decode("latin1"): 0.0 for t in vocabulary.bytes}
    for _, _, ids, values in vocabulary.by_length:
        weights |= {vocabulary.bytes[i].decode("latin1"): w for i, w in zip(ids.tolist(), values.tolist(), strict=True)}
    ways = {("the",): 0, ("t", "he"): 0, ("th", "e"): 0, ("t", "h", "e"): 0}
    expected = {way: float(np.prod([weights[p] for p in way])) for way in ways}
    for ids in drawn:
        ways[tuple(vocabulary.bytes[i].decode() for i in ids)] += 1
    for way, weight in expected.items():
        assert ways[way] / 20_000 == pytest.approx(weight / sum(expected.values()), abs=0.015)


def test_archives_give_back_what_was_written(spark, tmp_path):
    pages = [(3, "u3", "<p>same</p>"), (1, "u1", "<p>same</p>"), (2, None, None), (5, "u", ""), (None, "n", "é"), (9, "u9", PROSE[0] * 50)]
    archives = warc.write_archives(spark.createDataFrame(pages, "page_id long, url string, html string"), f"file://{tmp_path}", archive_bytes=2000)
    found = {r.page_id: (r.payload_bytes, r.record_type, r.refers_to) for r in warc.read_archives(archives, f"file://{tmp_path}").collect()}
    long = len(PROSE[0]) * 50
    assert found == {1: (11, "response", None), 3: (11, "revisit", 1), 2: (0, "response", None), 5: (0, "revisit", 2), None: (2, "response", None), 9: (long, "response", None)}
    assert len(os.listdir(tmp_path)) >= 2 and warc.read_archives(archives, f"file://{tmp_path}").rdd.getNumPartitions() >= 2
    digests = {r.page_id: r.payload_digest for r in warc.read_archives(archives, f"file://{tmp_path}").collect()}
    assert digests == {i: base64.b32encode(hashlib.sha1((html or "").encode()).digest()).decode() for i, _, html in pages}
    fields, block = warc.parse_record(warc._record(1, "u", "D", None, b"x", "2024-01-02T03:04:05Z"))
    assert (fields["WARC-Date"], block) == ("2024-01-02T03:04:05Z", b"x")


def test_toxicity_on_texts_not_seen_in_training(spark):
    rng = np.random.default_rng(1)
    plain, bad = [f"plain{chr(97 + k % 26)}{k}word" for k in range(300)], ["vilestuff", "nastything", "horridfool"]  # made-up insults

    def text(toxic):
        return " ".join(rng.choice(plain, 60).tolist() + rng.choice(bad, 4).tolist() * toxic)

    labels = [int(k % 4 == 0) for k in range(400)]
    marks = spark.createDataFrame([*enumerate(labels), (1, None), (None, 1)], "doc_id long, toxic int")
    model = toxicity.fit_documents(documents(spark, [(k, text(y)) for k, y in enumerate(labels)]), marks)
    rows = [(k, text(k % 2)) for k in range(60)] + ODD
    found = toxicity.score_documents(documents(spark, rows), model).collect()
    assert all(0 <= r.score <= 1 for r in found) and len(found) == len(rows)
    assert [r.predicted for r in found[:60]] == [k % 2 for k in range(60)]


def test_base_spans_match_python_patterns(spark):
    # Invented addresses and numbers.
    rows = ODD + [(30, "é a.b@x-y.co.uk, 10.0.0.256 10.0.0.7.x 4111 1111 1111 1111 +1 (23) 555-2549 1"), (31, "a@b@c.de%x@y.zz 4111111111111112"), (32, "1" * 9000)]
    found = {r.doc_id: (r.n_email, r.n_ip, r.n_card, r.n_phone, r.base) for r in personal_data.find_personal_data(documents(spark, rows)).collect()}
    text = rows[len(ODD)][1]
    card, phone = text.index("4111"), text.index("+1")
    assert found[30] == (1, 1, 1, 1, f"email:2:15,ip:{text.index('10.0.0.7')}:{text.index('10.0.0.7') + 8},card:{card}:{card + 19},phone:{phone}:{len(text)}")
    assert found[31][:4] == (2, 0, 0, 0) and found[32][:4] == (0, 0, 0, 0) and found[1][4] == ""


def test_places_in_texts_with_very_many_matches(spark):
    # Invented addresses.
    text = "".join(f"a{k}@b.cc, {'é' * (k % 3)}10.0.0.{k % 300} " for k in range(60_000))
    found = [m.span() for m in re.finditer(r"a\d+@b\.cc", text)]
    spans = spark.createDataFrame([(text,)], "text string").select(personal_data.base_spans(F.col("text")).alias("s")).first().s
    assert [(s.start, s.end) for s in spans if s.kind == 0] == found and len(spans) > 100_000


def test_personal_data_in_other_forms_is_added(spark):
    # Invented addresses and numbers.
    rows = []
    for i in range(160):
        n = 2_000_000 + i * 7_919
        rows.append((i, f"Write to user{i}@site{i % 9}.example.org or call +49 30 {n} today. Order {n * 31} of 2024-03-{i % 28 + 1:02d} 10:{i % 60:02d} has 1{n} items. Card {('4111 1111 1111 1111', '5500000000000004')[i % 2]}"))
    other = {200: "name [at] site [dot] org", 201: "(030) 1234567", 202: "0049 30 7654321"}
    after_code = "Code 12345 4111111111111111"
    rows += [(204, after_code), (205, after_code[:-1] + "2")]
    rows += [(i, f"Write or call {span} today.") for i, span in other.items()] + [(203, "Order 81234567 of 2024-03-09 has items.")]
    found = {r.doc_id: (r.base, r.spans) for r in personal_data.find_personal_data(documents(spark, rows)).collect()}
    for i, span in other.items():
        assert found[i] == ("", f"{'phone' if i > 200 else 'email'}:14:{14 + len(span)}")
    assert found[203] == found[205] == ("", "") and found[204] == ("", "card:11:27")
    assert sum(base != spans for i, (base, spans) in found.items() if i < 200) == 0


def test_trees_learn_from_every_candidate(spark):
    # Invented candidates: half of the 45,000 examples start with a plus sign, the others hold an @.
    spans = spark.range(46_000).selectExpr("id as text_hash", "0 as start", "0 as kind", "if(id < 45000, 1D, null) as example")
    late = F.col("example").isNotNull() & (F.xxhash64("text_hash", "start", "kind") > 0)
    marks = {"plus": late, "at": F.col("example").isNotNull() & ~late}
    spans = spans.select("*", *[marks.get(name, F.lit(0)).cast("double").alias(name) for name in personal_data.FEATURES])
    trees, threshold = personal_data.fit_trees(spans)
    passed = personal_data._scored(trees, spans).groupBy("plus", "at").agg(F.min(F.col("chance") >= threshold).alias("passed"))
    assert {(r.plus, r.at): r.passed for r in passed.collect()} == {(1, 0): True, (0, 1): True, (0, 0): False}


def test_quality_counts_and_bands(spark):
    noise = hashlib.sha256(b"").hexdigest()
    random = "\n".join(" ".join(hashlib.sha256(f"{i}{k}".encode()).digest().hex()[:5] for k in range(9)) for i in range(60))
    rows = ODD + [(40, PROSE[2]), (41, " ".join(["again and"] * 60)), (42, random), (43, f"a#b\n{noise}\n a#b\na#b")]
    found = {r.doc_id: r for r in compression_quality.judge_quality(documents(spark, rows)).collect()}
    assert found[40].kept and not found[41].kept and found[41].base_failed and found[1].n_words == 0
    assert (found[43].n_symbols, found[43].n_dup_lines, found[43].word_chars) == (3, 1, 73)
    words = re.findall(r"\S+", rows[len(ODD) + 1][1])
    assert found[41].n_repeat_words == len(words)
