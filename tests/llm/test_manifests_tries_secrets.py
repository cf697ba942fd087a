"""Dataset proofs, conversation tries and secret scans against plain Python on small made-up rows, odd ones included."""

from __future__ import annotations

import hashlib
import random
import re

import pytest
from pyspark.sql import functions as F

from crease.llm import conversation_trie, merkle, secret_scan


def _sha(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def _tree(digests):
    """Top of a tree of runs of 16, and the siblings of each digest from the bottom up."""
    siblings, below = [[] for _ in digests], [[i] for i in range(len(digests))]
    while len(digests) > 1:
        runs = [range(i, min(i + 16, len(digests))) for i in range(0, len(digests), 16)]
        for run in runs:
            for i in run:
                step = "".join(digests[run.start:i]), "".join(digests[i + 1:run.stop])
                for leaf in below[i]:
                    siblings[leaf].append(step)
        digests, below = [_sha(*(digests[i] for i in run)) for run in runs], [[x for i in run for x in below[i]] for run in runs]
    return digests[0], siblings


@pytest.mark.parametrize("sizes", [{"a": 1}, {"a": 17}, {None: 1, "a": 16, "b": 300, "ä": 33}, {f"s{i}": 1 + i % 3 for i in range(40)}])
def test_proofs_equal_those_of_a_tree_in_plain_python(spark, sizes):
    # Columns are named like those the operator uses or adds.
    rows = [(s, i if i % 50 else None, _sha(f"{s} {i // 2}"), "n", "old") for s, n in sizes.items() for i in range(n)]
    leaves = spark.createDataFrame(rows, "source string, doc_id long, leaf string, n string, root string").repartition(5)
    tops, steps = [], {}
    for source in sorted(sizes, key=lambda s: (s is not None, (s or "").encode())):
        own = sorted((r for r in rows if r[0] == source), key=lambda r: (r[1] is not None, r[1] or 0, r[2]))
        top, siblings = _tree([r[2] for r in own])
        tops.append((source, top))
        steps |= {(source, r[1], r[2]): s for r, s in zip(own, siblings)}
    root, above = _tree([top for _, top in tops])
    more = {source: (top, siblings) for (source, top), siblings in zip(tops, above)}
    got = merkle.prove_rows(leaves).withColumn("folded", merkle.fold(F.col("leaf"), F.col("steps"))).collect()
    assert len(got) == len(rows)
    for r in got:
        assert (r.n, r.root, r.folded, r.subroot) == ("n", root, root, more[r.source][0])
        if r.doc_id is not None:
            assert [tuple(s) for s in r.steps] == steps[r.source, r.doc_id, r.leaf] + more[r.source][1]


def test_no_rows_have_no_proofs_and_a_changed_row_fails_its_own(spark):
    layout = "source string, doc_id long, leaf string"
    assert merkle.prove_rows(spark.createDataFrame([], layout)).collect() == []
    proven = merkle.prove_rows(spark.createDataFrame([("s", i, _sha(str(i))) for i in range(40)], layout))
    other = F.when(F.col("doc_id") == 7, F.lit(_sha("changed"))).otherwise(F.col("leaf"))
    bad = proven.where(merkle.fold(other, F.col("steps")) != F.col("root")).collect()
    assert [r.doc_id for r in bad] == [7]


def test_record_digest_tells_nulls_and_borders_apart(spark):
    rows = [(1, "ab", "c"), (1, "a", "bc"), (1, None, "c"), (1, "-", "c"), (None, "é", ""), (1, "", None)]
    df = spark.createDataFrame(rows, "a long, b string, c string").select(merkle.record_digest(F.col("a"), F.col("b"), F.col("c")).alias("d"))
    field = lambda v: "-" if v is None else f"{len(str(v).encode())}:{v}"
    assert [r.d for r in df.collect()] == [_sha(*map(field, r)) for r in rows]


def _trie(conversations):
    """All nodes of a trie over {conv_id: turns}, as the operator gives them."""
    members = {}
    for c, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members.setdefault(tuple(turns[:depth]), []).append(c)
    rows, sums = [], {}
    for node in sorted(members, key=len, reverse=True):
        children = [n for n in members if n and n[:-1] == node]
        saved = (len(members[node]) - 1) * len(node[-1][1] if node else "") + sum(sums[n][1] for n in children)
        sums[node] = sum(sums[n][0] for n in children) or 1, saved
        ends = ",".join(str(c) for c in sorted(members[node]) if len(conversations[c]) == len(node))
        rows.append((min(members[node]), len(node), min(members[node[:-1]]) if node else None, len(members[node]), len(children), *sums[node], _sha(ends)))
    return sorted(rows, key=repr)


@pytest.mark.parametrize("run_ids", [2, 256])
def test_trie_equals_one_in_plain_python(spark, monkeypatch, run_ids):
    monkeypatch.setattr(conversation_trie, "RUN_IDS", run_ids)
    rng = random.Random(3)
    conversations = {c: [(rng.choice(["user", "assistant"]), rng.choice(["", "hi", "é", "x y"])) for _ in range(rng.randint(1, 5))] for c in range(150)}
    conversations |= {1000 + c: [("user", "hi")] * 3 for c in range(60)}        # copies
    conversations[2000] = conversations[2001] = [("user", f"turn {i}") for i in range(120)]
    conversations[2002] = conversations[2000][:4] + [("user", "other")]
    rows = [(c, i, role or None, text or None, "extra") for c, turns in conversations.items() for i, (role, text) in enumerate(turns)]
    turns = spark.createDataFrame(rows + [(None, 1, "user", "no conversation", "")], "conv_id long, turn long, role string, text string, path string").repartition(4)
    got = conversation_trie.prefix_trie(conversation_trie.keyed_turns(turns)).collect()
    assert sorted(map(tuple, got), key=repr) == _trie(conversations)


def test_tries_without_turns(spark):
    layout = f"conv_id long, turns {conversation_trie.PATH}"
    assert conversation_trie.prefix_trie(spark.createDataFrame([], layout)).collect() == []
    root, = conversation_trie.prefix_trie(spark.createDataFrame([(5, []), (3, None)], layout)).collect()
    assert tuple(root) == (3, 0, None, 2, 0, 1, 0, _sha("3,5"))


#: Made up for these tests; none of these values is or was a credential.
TEXTS = [None, "", "plain words only", "password: hunter", "Password = 'short'", "API_KEY=abcdef api-key=abcdef apikey : \"a/b+c=\"",
         "AKIA" + "A1B2" * 4 + " AKIASHORT AKIA" + "Z" * 15, "0123456789abcdef" * 2 + "XYZ" + "deadbeef" * 3 + " deadbeef",
         "é secret_token=00112233445566778899aabbccddeeff é", "paſſword=abcdefgh Key token=abcdefg", "token=\n" * 3, "w " * 50_000 + "token=abcdefgh"]


def test_known_secrets_equal_a_plain_search(spark):
    model = secret_scan.fit([])
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(TEXTS)] + [(None, TEXTS[3], "x")], "doc_id long, text string, spans string")
    patterns = {"assign": (r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", lambda m: len(m[2]) >= 6),
                "access": ("AKIA[A-Z0-9]+", lambda m: len(m[0]) >= 20), "hex": ("[0-9a-f]+", lambda m: len(m[0]) >= 24)}
    rows = secret_scan.scan_secrets(docs, model).collect()
    assert len(rows) == len(TEXTS) + 1
    for r in rows:
        text = TEXTS[3 if r.doc_id is None else r.doc_id] or ""
        want = [(kind, m.start(), m.end()) for kind, (pattern, enough) in patterns.items()
                for m in re.finditer(pattern, text, re.A | (re.I if kind == "assign" else 0)) if enough(m)]
        assert [tuple(s) for s in r.spans if s.kind != secret_scan.TAGGED] == sorted(want, key=lambda s: s[1])
    assert secret_scan.scan_secrets(docs.limit(0), model).collect() == []


def _passages(seed, n=150):
    rng = random.Random(seed)
    words = ["".join(rng.choices("aeioubcdlmnrst", k=rng.randint(2, 9))) for _ in range(400)]
    return [" ".join(rng.choices(words, k=45)) for _ in range(n)]


def test_model_finds_held_out_secrets_and_leaves_plain_text_alone():
    tagger = secret_scan.Tagger(secret_scan.fit(_passages(1)))
    rng, found, wanted, wrong = random.Random(8), 0, 0, 0
    for passage in _passages(2):
        text, secrets = secret_scan._example(passage, rng)
        spans = tagger.spans(text)
        hit = [s for s in set(secrets) if any(a < s[1] and s[0] < b for a, b in spans)]
        found, wanted = found + len(hit), wanted + len(set(secrets))
        wrong += sum(not any(a < end and start < b for start, end in secrets) for a, b in spans)
    assert found > 0.75 * wanted and wrong < 0.1 * found
    assert sum(len(tagger.spans(p)) for p in _passages(3)) <= 1


def test_skipping_plain_stretches_changes_no_tag():
    model = secret_scan.fit(_passages(1, 60), rounds=10)
    tagger, rng = secret_scan.Tagger(model), random.Random(4)
    for passage in _passages(5, 40):
        text = secret_scan._example(passage, rng)[0]
        scores = tagger.token_scores(text, secret_scan.TOKEN.findall(text))
        assert tagger.tags(scores).tolist() == model.best(scores, None, None)
