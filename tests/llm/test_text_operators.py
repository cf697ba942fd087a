"""The text operators against plain Python on small made-up rows, odd ones included."""

from __future__ import annotations

import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest

from crease.llm import (components, decontaminate, license_scan, line_dedup, main_text, packed_ids, quality_model,
                        quality_rules, sentencepieces, simhash, url_filter)
from crease.llm.tables import literal_rows, tokenizer_file

LONG = " ".join(f"w{i % 997}x{i}" for i in range(30_000))
TEXTS = [None, "", "   \n ", "one", "a b c", LONG, "all rights reserved. CC-BY 4.0\nall rights reserved", "Ünï çødé ▁ \x00 漢字 😀",
         "same text twice " * 20, "same text twice " * 20, "x\n\nx\nlast line of it here now\nLAST line  of it here now"]
#: Extra columns are named like ones the operators add or use inside.
DOCS = "doc_id long, text string, n_words string, score string, id long, key string"


def _docs(spark, texts=TEXTS, nameless=True):
    rows = [(i, t, "kept", None, None, "k") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows + [(None, "no id", None, None, None, None)] * nameless, DOCS)


def _none(spark):
    return spark.createDataFrame([], DOCS)


def test_sentencepiece_ids_equal_the_library_and_decode_back():
    encoder = sentencepieces.PrefixTableEncoder(tokenizer_file(sentencepieces.VOCABULARY))
    rng, parts = random.Random(5), ["a", "aa", " ", "  ", "\n", "▁", "é", "漢", "\0", "ing", " the", "</s>", "...", "12", " " * 17]
    texts = ["".join(rng.choices(parts, k=rng.randint(0, 15))) for _ in range(3000)] + [t or "" for t in TEXTS]
    for text in texts:
        ids = np.frombuffer(encoder.encode(text), dtype="<u4").tolist()
        assert ids == [1, *encoder.library.encode(text), 2], repr(text)


def test_tokenize_has_a_row_for_every_row(spark):
    rows = sentencepieces.tokenize(_docs(spark)).collect()
    assert len(rows) == len(TEXTS) + 1
    assert [r.n_tokens for r in rows if r.doc_id in (0, 1)] == [2, 2]
    assert next(r.decoded for r in rows if r.doc_id == 5) == LONG
    assert sentencepieces.tokenize(_none(spark)).collect() == []


@pytest.mark.parametrize("bits", [1, 7, 8, 13, 16, 17, 24, 32])
def test_packed_ids_unpack_from_any_place(bits):
    ids = np.random.default_rng(bits).integers(0, 1 << bits, 1001, dtype=np.uint64).astype("<u4")
    data = packed_ids.pack(ids, bits)
    assert len(data) == -(-1001 * bits // 8)
    for start, end in ((0, 1001), (0, 0), (3, 4), (500, 1001)):
        assert packed_ids.unpack(data, bits, start, end).tolist() == ids[start:end].tolist()


def test_token_file_keeps_document_order_over_small_blocks(spark, tmp_path):
    packed_ids.write_token_file(_docs(spark).repartition(3), str(tmp_path / "t"), block_tokens=50)
    rows = sorted(packed_ids.read_token_file(spark, str(tmp_path / "t")).collect(), key=lambda r: r.start)
    assert [r.doc_id for r in rows] == [None, *range(len(TEXTS))]
    library, at = packed_ids.WordIds(tokenizer_file(packed_ids.VOCABULARY)).library, 0
    for r, text in zip(rows, ["no id", *TEXTS]):
        want = library.encode(text or "", add_special_tokens=False).ids + [packed_ids.END_ID]
        assert (r.start, r.n_tokens, np.frombuffer(r.ids, "<u4").tolist()) == (at, len(want), want)
        at += len(want)
    packed_ids.write_token_file(_none(spark), str(tmp_path / "none"))
    assert packed_ids.read_token_file(spark, str(tmp_path / "none")).count() == 0


def test_close_fingerprints_are_found_in_small_and_large_groups(spark):
    rng = random.Random(2)
    base = rng.getrandbits(64)
    prints = {0, (1 << 64) - 1, base} | {base ^ (1 << a) ^ (1 << b) for a in range(40) for b in range(a)}
    prints |= {rng.getrandbits(64) for _ in range(200)}
    signed = lambda p: p - (1 << 64) if p >> 63 else p
    found = simhash.close_pairs(spark.createDataFrame([(signed(p),) for p in prints] * 2, "print long")).collect()
    listed = sorted(prints)
    want = {frozenset((signed(a), signed(b))) for i, a in enumerate(listed) for b in listed[i + 1:] if (a ^ b).bit_count() <= 2}
    assert len(found) == len(want) and {frozenset(r) for r in found} == want


def test_near_duplicates_share_the_least_id(spark):
    found = {r.doc_id: r.component_id for r in simhash.near_duplicates(_docs(spark)).collect()}
    assert (found[0], found[1], found[2], found[9], found[5]) == (0, 0, 0, 8, 5)
    kept = simhash.keep_one_of_each(_docs(spark, nameless=False))
    assert kept.columns == _docs(spark).columns and {0, 5, 8} <= {r.doc_id for r in kept.collect()}
    assert simhash.near_duplicates(_none(spark)).collect() == []


def test_unrelated_rows_without_an_id_all_stay(spark):
    words = LONG.split()
    texts = [" ".join(words[i:i + 50]) for i in range(0, 250, 50)]
    rows = [(1, texts[0]), (None, texts[0]), (None, texts[1]), (None, texts[2]), (None, texts[2]), (7, texts[3]), (7, texts[4])]
    kept = simhash.keep_one_of_each(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted(map(tuple, kept), key=str) == sorted(set(rows) - {(None, texts[0])}, key=str)


def test_components_of_a_chain_and_a_star(spark):
    links = [(i, i + 1) for i in range(1, 40)] + [(100, n) for n in range(101, 160)] + [(7, 7), (None, 3), (2, 1)]
    roots = {r.node: r.root for r in components.components(spark.createDataFrame(links, "x long, y long")).collect()}
    assert roots == {n: 1 for n in range(1, 41)} | {n: 100 for n in range(100, 160)}


def test_line_dedup_removes_later_matches_only(spark):
    rows = {r.doc_id: r for r in line_dedup.drop_repeated_lines(_docs(spark)).collect()}
    assert rows[10].text == "x\n\nlast line of it here now" and rows[10].n_removed == 2
    assert rows[8].text == TEXTS[8] and rows[9].text == ""
    assert rows[0].text is None and rows[1].text == "" and rows[2].text == TEXTS[2] and rows[None].text == "no id"
    words = [f"w{i}" for i in range(60)]
    near, far = " ".join(words[:-1] + ["other"]), " ".join(words[::2] + words[1::2])
    got = {r.doc_id: r.text for r in line_dedup.drop_repeated_lines(_docs(spark, [" ".join(words), near, far], False)).collect()}
    assert got == {0: " ".join(words), 1: "", 2: far}
    assert line_dedup.drop_repeated_lines(_none(spark)).collect() == []


def test_line_dedup_equals_comparing_all_lines(spark):
    rng, made = random.Random(3), []
    for _ in range(260):
        words = rng.choice(made).split() if made and rng.random() < 0.6 else [rng.choice("abcdefgh") + rng.choice(["é", "", "漢"]) for _ in range(rng.randint(1, 60))]
        if rng.random() < 0.7:
            words[rng.randrange(len(words))] = "changed"
        made.append(rng.choice([" ", "\t ", "  "]).join(words))
    texts = ["\n".join(made[i:i + 13]) + "\n \n" for i in range(0, 260, 13)]
    earlier, want = [], []
    for text in texts:
        left = []
        for line in text.split("\n"):
            words = line.lower().split()
            found = {tuple(words[i:i + 5]) for i in range(max(len(words) - 4, 1))}
            if not words or all(len(found & e) < 0.8 * len(found | e) for e in earlier):
                left.append(line)
            earlier += [found] if words else []
        want.append("\n".join(left))
    rows = line_dedup.drop_repeated_lines(_docs(spark, texts, False)).collect()
    assert [r.text for r in sorted(rows, key=lambda r: r.doc_id)] == want and sum(r.n_removed for r in rows) > 50


def test_line_dedup_does_not_pair_up_lines_that_share_only_a_passage(spark, monkeypatch):
    rng, compare, compared = random.Random(4), line_dedup._matches, []
    passage = [f"rare{i}" for i in range(8)]
    texts = [" ".join(rng.choices("abcdefghij", k=10) + passage + rng.choices("abcdefghij", k=10)) for _ in range(60)]
    monkeypatch.setattr(line_dedup, "_matches", lambda pairs, *more: compared.append(pairs.distinct().count()) or compare(pairs, *more))
    assert {r.n_removed for r in line_dedup.drop_repeated_lines(_docs(spark, texts, False)).collect()} == {0}
    assert sum(compared) < len(texts)


def test_line_dedup_keeps_columns_named_like_its_own(spark):
    docs = spark.createDataFrame([(-9, "A  b c d e f", 1, 2, 3), (2**63 - 1, "a b c d e f\nx", 4, 5, 6)],
                                 "doc_id long, text string, _kept int, _lines int, place int")
    rows = sorted(line_dedup.drop_repeated_lines(docs).collect())
    assert [tuple(r) for r in rows] == [(-9, "A  b c d e f", 1, 2, 3, 0), (2**63 - 1, "x", 4, 5, 6, 1)]


def test_quality_rule_counts_match_plain_python(spark):
    weights = quality_rules.gram_weights(_docs(spark), _docs(spark).where("doc_id = 4"))
    rows = quality_rules.with_quality_rules(_docs(spark, nameless=False), weights).collect()
    for r, text in zip(sorted(rows), TEXTS):
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        windows = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
        many = Counter(windows)
        covered = {i + k for i, w in enumerate(windows) if many[w] > 1 for k in range(3)}
        assert (r.n_words, r.n_repeat_words, r.word_chars) == (len(words), len(covered), sum(map(len, words)))
        assert r.base_failed == (len(words) < 50 or 2 * len(covered) > len(words))
    assert quality_rules.gram_weights(_none(spark), _none(spark)) == [0.0] * quality_rules.BUCKETS


def test_quality_rules_reject_junk_and_keep_clean_text(spark):
    # Made-up texts: every fifth is junk, with a symbol in place of one word in forty.
    rng = random.Random(3)
    vocabulary = LONG.split()[:20]
    texts = [" ".join("#*$%"[k // 40] if i % 5 == 0 and k % 40 == 0 else rng.choice(vocabulary) for k in range(160)) for i in range(300)]
    docs = _docs(spark, texts, nameless=False)
    trusted = docs.where("doc_id % 5 IN (1, 2)")
    judged = quality_rules.with_quality_rules(docs, quality_rules.gram_weights(docs, trusted))
    rows = quality_rules.with_verdict(judged, trusted).collect()
    assert not any(r.base_failed for r in rows)
    assert [r.doc_id for r in rows if r.kept != bool(r.doc_id % 5)] == []
    assert all(r.kept != r.base_failed for r in quality_rules.with_verdict(judged, trusted.limit(0)).collect())


def test_license_phrases_have_word_places_and_inner_matches_go(spark):
    rules = [(i, k, f"(?<= )(?:{p})(?= )", q, label) for i, (k, p, q, label) in enumerate(license_scan.signature_rules())]
    table = literal_rows(spark, rules, ["rule", "keyword", "pattern", "priority", "label"])
    texts = [*TEXTS, "Text licensed under CC BY-NC 4.0.", "This is licensed under the GNU General Public License, version 3."]
    rows = {r.doc_id: r for r in license_scan.scan_licenses(_docs(spark, texts), table).collect()}
    assert (rows[6].n_base, rows[6].first_word, rows[6].last_word, rows[6].base_labels) == (3, 0, 7, "cc-by,reserved")
    assert (rows[11].labels, rows[11].score, rows[12].labels, rows[12].first_word) == ("cc-by,cc-by-nc", 1.0, "gpl", 6)
    assert (rows[0].n_words, rows[0].first_word, rows[0].labels, rows[0].score) == (0, None, "", 0.0)
    assert len(rows) == len(texts) + 1


def test_each_license_rule_finds_its_match_alone(spark):
    names = {"gpl": "GNU GPL|General Public License", "lgpl": "LGPL|GNU Lesser General Public License|Library General Public License",
             "agpl": "AGPL|GNU Affero General Public License", "gfdl": "GFDL|GNU Free Documentation License",
             "apache": "Apache|Apache Software License", "mit": "MIT License", "bsd": "BSD|New BSD 3-Clause License", "isc": "ISC",
             "mpl": "MPL|Mozilla Public License", "epl": "EPL|Eclipse Public License",
             "cddl": "CDDL|Common Development and Distribution License", "boost": "BSL|Boost Software License",
             "artistic": "Artistic License", "zlib": "zlib License", "ms-pl": "MS-PL|Microsoft Public License",
             "eupl": "EUPL|European Union Public Licence", "odbl": "ODbL|Open Database License", "ofl": "OFL|SIL Open Font License",
             "psf": "PSF License|Python Software Foundation License", "cc0": "CC0|CC-0|Creative Commons Zero",
             "cc-by": "CC BY|Creative Commons Attribution", "cc-by-nc": "CC BY-NC|Creative Commons Attribution-NonCommercial",
             "cc-by-sa": "CC BY-SA|Creative Commons Attribution-ShareAlike", "cc-by-nd": "CC BY-ND|Creative Commons Attribution-NoDerivatives",
             "cc-by-nc-sa": "CC BY-NC-SA", "cc-by-nc-nd": "CC BY-NC-ND|Creative Commons by-nc-nd"}
    assert set(names) == set(license_scan.NAMES.values())
    forms = ["{} v3", "{} version 3", "{} 2.0", "licensed under {}", "released under the {}", "available under {}", "distributed under {}",
             "SPDX-License-Identifier: {}", "under the {}"]
    cases = [(form.format(name), label) for label, all_names in names.items() for name in all_names.split("|") for form in forms]
    cases += [("All rights reserved", "reserved"), ("in the public domain", "public-domain"), ("Copyright 2020", "copyright"),
              ("Permission is hereby granted, free of charge", "mit"), ("proprietary and confidential", "proprietary"),
              ("Redistribution and use in source and binary forms", "bsd"), ("mit Version 2", ""), ("mit 2,5 Prozent", "")]
    rules = [(i, k, f"(?<= )(?:{p})(?= )", q, label) for i, (k, p, q, label) in enumerate(license_scan.signature_rules())]
    table = literal_rows(spark, rules, ["rule", "keyword", "pattern", "priority", "label"])
    rows = license_scan.scan_licenses(_docs(spark, [text for text, _ in cases], nameless=False), table).collect()
    assert [(cases[r.doc_id], r.labels) for r in rows if cases[r.doc_id][1] not in r.labels.split(",")] == []


def test_benchmark_items_are_found_in_long_documents(spark):
    words = LONG.split()
    items = [(1, " ".join(words[9000:9030])), (2, "never seen in any text here"), (3, None), (4, "one"), (5, " \t"), (None, "a b c"),
             (6, " ".join(words[100:120] + ["changed"] * 20))]
    found = decontaminate.find_leaks(_docs(spark), spark.createDataFrame(items, "item_id long, text string")).collect()
    assert sorted((r.doc_id, r.item_id, r.containment) for r in found) == [(3, 4, 1.0), (5, 1, 1.0)]
    clean = decontaminate.without_leaks(_docs(spark), spark.createDataFrame(items, "item_id long, text string"))
    assert clean.columns == _docs(spark).columns and clean.count() == len(TEXTS) - 1


def test_url_rules(spark):
    rules = literal_rows(spark, url_filter.SITE_RULES, ["rule", "verdict"])
    want = {None: (None, "allow"), "x": (None, "allow"), "http://A.Example.NET/en/1?q": ("example.net/en/", "allow"),
            "http://net/": ("net/", "block"), "http://net": (None, "allow"), "ftp://b.example.com/de/x#y": ("example.com/de/", "block"),
            "http://notexample.com/de/": (None, "allow"), "http://a.org/fr/b/c": ("org/fr/", "allow")}
    pages = spark.createDataFrame([(u, "old") for u in want] * 2, "url string, rule string")
    rows = url_filter.judge_urls(pages, rules).collect()
    assert len(rows) == 2 * len(want) and all((r.rule, r.verdict) == want[r.url] for r in rows)


def test_main_text_keeps_the_article_and_drops_shared_lines(spark):
    menu = "<div>Home page</div><p>Our team</p>"
    pages = [(1, "http://a.b/x/1", f"<body>{menu}<p>First  &amp; only</p>"), (2, "http://a.b/x/2", f"<body>{menu}<p>Second<br>part</p>"),
             (3, "http://a.b/x/3", "<nav>Menu</nav><article><h1>T</h1><p>A <b>b</b>c</p><div class='comments'>no</div></article><footer>f"),
             (4, None, None), (5, "http://c.d/", ""), (6, "http://e.f", "<p>alone <script>var t='</p>';</script>here")]
    df = spark.createDataFrame(pages, "page_id long, url string, html string").coalesce(1)
    texts = {r.page_id: r.text for r in main_text.extract_main_text(df).collect()}
    assert texts == {1: "First & only", 2: "Second part", 3: "T A bc", 4: "", 5: "", 6: "alone here"}


def test_copies_of_an_unmarked_page_keep_their_article(spark):
    page = "<p>Menu of the site</p><p>{} text</p>"
    pages = [(1, "http://a.b/x?from=1", page.format("One")), (2, "http://a.b/x?from=2", page.format("One")),
             (2, "http://a.b/x?from=2", page.format("One")), (3, "http://a.b/y", page.format("Other")), (4, "http://c.d/", page.format("Other"))]
    df = spark.createDataFrame(pages, "page_id long, url string, html string").coalesce(1)
    texts = sorted((r.page_id, r.text) for r in main_text.extract_main_text(df).collect())
    assert texts == [(1, "One text"), (2, "One text"), (2, "One text"), (3, "Other text"), (4, "Menu of the site Other text")]


@pytest.mark.parametrize("page", [
    "<body class='home no-sidebar'><article>{}</article>",
    "<html class='no-cookies'><body><main class='has-sidebar'>{}</main>",
    "<article class='post comments-open'>{}<article class='comment'>no</article></article>",
    "<p>menu</p><div class='content-sidebar'><div class='with-banner'><article class='tag-social'>{}</article></div></div>",
    "<div class='no-sidebar'><main><h1></h1><div class='has-menu'><article>{}</article></div></main></div><p>more</p>",
    "<article>{}</article><div class='related'><article>teaser</article></div>",
    "<main>{}<div class='comments'><article class='comment-body'>a much longer comment than the text it is about</article></div></main>",
    "<div role='main' class='nav-open'>{}</div><div class='sidebar'>no</div>"])
def test_words_in_a_class_never_leave_out_the_article(page):
    lines = main_text.page_lines(page.format("<p>The whole text</p><p>of it</p>"))
    assert " ".join(x.text for x in lines if x.article and not x.left_out) == "The whole text of it"


def test_longest_common_subsequence_is_longest():
    rng = random.Random(4)
    for _ in range(200):
        a, b = ([rng.choice("abcd") for _ in range(rng.randint(0, 9))] for _ in range(2))
        table = [[0] * (len(b) + 1) for _ in range(len(a) + 1)]
        for i, x in enumerate(a):
            for j, y in enumerate(b):
                table[i + 1][j + 1] = table[i][j] + 1 if x == y else max(table[i][j + 1], table[i + 1][j])
        assert len(main_text.shared_lines(a, b)) == table[-1][-1]


def test_classifier_is_right_on_held_out_rows(spark):
    rng = random.Random(1)
    good = lambda: " ".join(rng.choice(["river", "stone", "cloud", "walks", "slowly", "under"]) for _ in range(60))
    texts = [good() if i % 3 else "BUY!! NOW### " * 20 for i in range(240)]
    labels = spark.createDataFrame([(i, int(i % 3 > 0)) for i in range(240)], "doc_id long, quality int")
    docs = _docs(spark, texts)
    scored = quality_model.with_quality(docs, quality_model.train(docs, labels)).where("doc_id IS NOT NULL").collect()
    held = [r for r in scored if zlib.crc32(str(r.doc_id).encode()) % 4 == 2]
    assert len(held) > 30 and all(r.predicted == int(r.doc_id % 3 > 0) for r in held)
    empty = quality_model.with_quality(_docs(spark), quality_model.train(_docs(spark), labels.limit(0))).collect()
    assert {r.score for r in empty} == {0.5} and len(empty) == len(TEXTS) + 1
