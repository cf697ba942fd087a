"""Columns of the text operators against plain Python on random made-up texts, with clashing column names."""

from __future__ import annotations

import math
import random
import re
from itertools import combinations

import numpy as np
import pytest
import xxhash

from crease.llm import decontaminate, license_scan, main_text, quality_model, quality_rules, simhash, url_filter
from crease.llm.tables import literal_rows

WORDS = ["a", "the", "cc", "by", "CC", "#x", "$", "é", "word,", "<b>", "all", "rights", "reserved", "general", "public", "license", "漢字"]
#: Names that operators use inside or add.
CLASHING = ("_norm", "_base", "_has", "_key", "_labels", "_score", "_words", "_pairs", "_windows", "_order", "_near", "_places", "_row", "_first", "_rule", "_verdict")


def _texts(n=60, seed=1):
    rng = random.Random(seed)
    return [None, "", " \n "] + ["".join(rng.choice(WORDS) + rng.choice([" ", " ", "\n", "\t ", "-"]) for _ in range(rng.randint(1, 90))) for _ in range(n)]


def _table(spark, texts, column="text"):
    names = ", ".join(f"{c} string" for c in CLASHING)
    return spark.createDataFrame([(i, t, *CLASHING) for i, t in enumerate(texts)], f"doc_id long, {column} string, {names}")


def _unharmed(rows):
    return all(r[c] == c for r in rows for c in CLASHING)


def test_quality_counts_and_likelihood(spark):
    texts = _texts()
    weights = [math.sin(i) for i in range(quality_rules.BUCKETS)]
    rows = quality_rules.with_quality_rules(_table(spark, texts), weights).collect()
    assert _unharmed(rows) and len(rows) == len(texts)
    signed = lambda h: h - (1 << 64) if h >> 63 else h
    h = lambda data, seed=42: xxhash.xxh64_intdigest(data, seed)
    for r in rows:
        text = texts[r.doc_id] or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        windows = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
        repeated = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(3)}
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == (
            len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated))
        own = [h(w.encode()) for w in words]
        # A pair's hash is that of its second word's hash, seeded with that of its first one.
        pairs = [h(b.to_bytes(8, "little"), h(a.to_bytes(8, "little"))) for a, b in zip(own, own[1:])]
        want = sum(weights[signed(x) % quality_rules.BUCKETS] for x in own + pairs) / max(1, len(own + pairs))
        assert r.likelihood_ratio == pytest.approx(want, abs=1e-9)


def test_license_base_columns(spark):
    texts = _texts(seed=2)
    rules = literal_rows(spark, [(0, "license", "(?<= )(?:public license)(?= )", 2, "some")], ["rule", "keyword", "pattern", "priority", "label"])
    rows = license_scan.scan_licenses(_table(spark, texts), rules).collect()
    assert _unharmed(rows) and len(rows) == len(texts)
    phrases = {("cc", "by"): "cc-by", ("general", "public", "license"): "gpl", ("all", "rights", "reserved"): "reserved"}
    for r in rows:
        small = re.sub("[A-Z]", lambda m: m[0].lower(), texts[r.doc_id] or "")
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", small)
        at = [(i, label) for i in range(len(words)) for p, label in phrases.items() if tuple(words[i:i + len(p)]) == p]
        places = [i for i, _ in at]
        assert (r.n_words, r.n_base, r.first_word, r.last_word, r.base_labels) == (
            len(words), len(at), min(places, default=None), max(places, default=None), ",".join(sorted({label for _, label in at})))


def test_fingerprints_and_survivors(spark):
    texts = _texts(seed=3)
    for text in texts:
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        shingles = [" ".join(words[i:i + 3]) for i in range(len(words) - 2)] or [" ".join(words)] * bool(words)
        hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
        want = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
        assert simhash.simhash(text) % (1 << 64) == want
    kept = simhash.keep_one_of_each(_table(spark, texts)).collect()
    assert _unharmed(kept) and 0 in {r.doc_id for r in kept} and not {1, 2} & {r.doc_id for r in kept}


def test_url_rules(spark):
    rng = random.Random(4)
    hosts, paths = ["example.net", "a.example.net", "Example.COM", "x.org", "notexample.net", "net", ""], ["", "/", "/en/", "/en", "/de/x", "/fr/a?b=/en/", "#/en/", "?x"]
    urls = [None, "", "no scheme"] + [f"{rng.choice(['http', 'x'])}://{rng.choice(hosts)}{rng.choice(paths)}" for _ in range(150)]
    rules = [("net/", "block"), ("example.net/en/", "allow"), ("example.com/de/", "block"), ("org/fr/", "allow")]
    rows = url_filter.judge_urls(_table(spark, urls, "url"), literal_rows(spark, rules, ["rule", "verdict"])).collect()
    assert _unharmed(rows) and len(rows) == len(urls)
    for r in rows:
        m = re.search(r"://([^/?#]*)([^?#]*)", urls[r.doc_id] or "")
        host, path = (m[1].lower(), m[2]) if m else ("", "")
        fits = [(rule, verdict) for rule, verdict in rules if f".{host}".endswith("." + rule.split("/")[0]) and path.startswith(rule[rule.index("/"):])]
        rule, verdict = max(fits, key=lambda f: len(f[0]), default=(None, "allow"))
        assert (r.host, r.path, r.rule, r.verdict) == (host, path, rule, verdict), urls[r.doc_id]


def test_pair_term_equals_a_sum_over_all_pairs():
    rng = np.random.default_rng(5)
    width = quality_model.WORD_BUCKETS + len(quality_model.STRUCTURE)
    model = quality_model.FactorisationMachine(0.1, rng.normal(0, .1, width), rng.normal(0, .3, (width, 4)), np.zeros(len(quality_model.STRUCTURE)),
                                               np.ones(len(quality_model.STRUCTURE)))
    for text in _texts(8, seed=6):
        buckets, weights, shape = quality_model.features(text)
        x = [*zip(buckets, weights), *zip(range(quality_model.WORD_BUCKETS, width), model.scaled(shape))]
        total = model.bias + sum(v * model.linear[i] for i, v in x) + sum(a * b * (model.factors[i] @ model.factors[j]) for (i, a), (j, b) in combinations(x, 2))
        assert model.score(text) == pytest.approx(1 / (1 + math.exp(-total)), abs=1e-9)


def test_main_text_of_pages_of_one_site(spark):
    rng = random.Random(7)
    word = lambda: "".join(rng.choices("abcdefg", k=6))
    pages, want = [], {}
    for i in range(30):
        own, marked = [" ".join(word() for _ in range(5)) for _ in range(4)], i % 2
        body = "".join(f"<p>{line}\n </p>" for line in own)
        pages.append((i, f"http://site.example/{i:02}", f"<div>Site name</div><nav>Menu {word()}</nav><div>Shared line</div>"
                      f"{'<article>' * marked}{body}{'</article>' * marked}<footer>{word()}</footer><div>About &amp; more</div>"))
        want[i] = " ".join(own)
    table = spark.createDataFrame(pages, "page_id long, url string, html string").coalesce(1)
    assert {r.page_id: r.text for r in main_text.extract_main_text(table).collect()} == want


def test_benchmark_items_inside_long_texts(spark):
    rng = random.Random(9)
    words = ["".join(rng.choices("abcdefgh", k=4)) for _ in range(3000)]
    items = [" ".join(rng.choices(words, k=rng.randint(12, 60))) for _ in range(25)]
    docs = [" ".join(rng.choices(words, k=rng.randint(50, 3000))) for _ in range(40)]
    leaks = set()
    for d in range(0, 40, 3):
        i = rng.randrange(len(items))
        at = rng.randint(0, len(docs[d]))
        docs[d] = f"{docs[d][:at]} {items[i]} {docs[d][at:]}"
        leaks.add(d)
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    kept = decontaminate.without_leaks(spark.createDataFrame(list(enumerate(docs)), "doc_id long, text string"), benchmark).collect()
    assert {r.doc_id for r in kept} == set(range(40)) - leaks
