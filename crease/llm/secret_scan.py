"""Secret scan: known patterns, and a conditional random field for secrets of no known form.

A text is cut into words and marks.  A linear-chain conditional random field tags each as
the beginning of a secret, its inside, or outside of any.  It judges a token by its shape, the marks beside
it, the word before it and the look of the whole text, and Viterbi's method finds the
best tags for all tokens together.  Long stretches of plain text cost no search: where "outside" leads by
more than neighbouring tags can make up for, it is part of the best answer, and only what
lies between such tokens is searched.
"""

from __future__ import annotations

import hashlib
import random
import re
import string
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crease.llm.tables import read

ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
#: Name, pattern and the group that holds the secret.
PATTERNS = (("assign", ASSIGN, 2), ("access", re.compile("AKIA[A-Z0-9]{16,}"), 0), ("hex", re.compile("[0-9a-f]{24,}"), 0))
MIN_ASSIGNED = 6
MIN_TAGGED = 8
TAGGED = "tagged"
KINDS = [*(kind for kind, _, _ in PATTERNS), TAGGED]

OUTSIDE, BEGIN, INSIDE = range(3)
TOKEN = re.compile(r"[^\W_]+|[^\w\s]|_")
#: Neighbouring words are hashed into so many rows of weights (a power of 2), one set of rows for each place.
WORD_ROWS = 1 << 12
BEFORE, AFTER, LAST_WORD = (i * WORD_ROWS for i in range(3))
#: Features of shapes are hashed into the rows behind; then come those for the look of a text, and one without weight.
SHAPE, SHAPE_ROWS = 3 * WORD_ROWS, 1 << 10
LOOK, LOOKS = SHAPE + SHAPE_ROWS, 6
NOTHING = LOOK + LOOKS
#: The last word before a token counts up to so many tokens away.
REACH = 5
#: Secrets are rarer than in the passages that the model learns from, so each must beat plain text by so much.
CAUTION = 5.0
#: The model is fitted on at most so many passages, each at most so many characters long.
FIT_PASSAGES = 400
PASSAGE_CHARS = 300
REMEMBERED = 500_000
#: Words of small letters with fewer characters differ in shape by their length alone.
PLAIN_WORD = 12

SECRET_NAMES = ("password passwd pwd passphrase secret token api_key apikey access_key secret_key client_secret "
                "private_key auth_token credential Authorization: Bearer").split(" ")
PLAIN_NAMES = "version name date id size count color url path title author page time user mail lang price phone".split()


def known_secrets(text: str) -> list[tuple[str, int, int, int]]:
    """Matches of the known patterns: kind, start, end, and where the secret itself starts; by start, then kind."""
    small = text.lower()
    found = [(kind, m.start(), m.end(), m.start(group)) for kind, pattern, group in PATTERNS
             if kind != "assign" or any(part in small for part in ("passw", "secret", "token", "api"))
             for m in pattern.finditer(text) if kind != "assign" or len(m[2]) >= MIN_ASSIGNED]
    return sorted(found, key=lambda f: (f[1], KINDS.index(f[0])))


def shape(token: str) -> tuple:
    """What a token looks like: its size, kinds of characters, changes between these, and share of vowels."""
    if len(token) < PLAIN_WORD and token.isalpha() and token.islower():
        return len(token), "a", 0, 0, ""
    kinds = "".join("a" if c.islower() else "A" if c.isupper() else "0" if c.isdigit() else "." for c in token)
    changes = sum(a != b for a, b in zip(kinds, kinds[1:]))
    vowels = sum(map(token.lower().count, "aeiou")) if len(token) >= PLAIN_WORD else 0
    size = len(token) if len(token) < 16 else 16 + min(len(token) // 8, 9)
    return size, "".join(sorted(set(kinds))), min(changes, 8), 8 * vowels // len(token), token if kinds == "." else ""


def shape_rows(look: tuple) -> list[int]:
    """Rows of weights for a shape; always five."""
    size, kinds, changes, vowels, mark = look
    features = ("size", size, kinds), ("changes", changes, size > 9), ("mark", mark), ("vowels", vowels, size > 9), ("all", changes // 3, kinds, size // 4)
    return [SHAPE + zlib.crc32(repr(f).encode("utf-8", "replace")) % SHAPE_ROWS for f in features]


def word_row(token: str) -> int:
    return zlib.crc32(token.lower().encode("utf-8", "replace")) % WORD_ROWS


def text_row(text: str, tokens: list[str]) -> int:
    """The row for the look of a whole text: how much of it is made of marks that programs and settings use."""
    return LOOK + min(LOOKS - 1, 40 * sum(map(text.count, "=:{}[]();\"'")) // max(1, len(tokens)))


@dataclass
class ConditionalRandomField:
    """Weights of each feature for each tag, and of each tag after another."""

    weights: np.ndarray
    moves: np.ndarray

    def slack(self) -> float:
        """The most that neighbouring tags can gain if a token is not tagged as outside."""
        moves = np.pad(self.moves, ((0, 1), (0, 1)))  # the last row and column: no neighbour
        return max(float((moves[:, tag, None] + moves[None, tag] - moves[:, OUTSIDE, None] - moves[None, OUTSIDE]).max())
                   for tag in (BEGIN, INSIDE))

    def lead(self, scores: np.ndarray, tags: np.ndarray) -> float:
        """By how much a secret with these tags beats plain text in its place."""
        around = np.r_[OUTSIDE, tags, OUTSIDE]
        return float((np.take_along_axis(scores, tags[:, None], 1)[:, 0] - scores[:, OUTSIDE]).sum()
                     + (self.moves[around[:-1], around[1:]] - self.moves[OUTSIDE, OUTSIDE]).sum())

    def best(self, scores: np.ndarray, before: int | None, after: int | None) -> list[int]:
        """The best tags of a run of tokens between two tags (None: an end of the text), by Viterbi's method."""
        moves, total, back = self.moves.tolist(), [0.0] * 3, []
        for i, score in enumerate(scores.tolist()):
            if i == 0:
                total = [s + (moves[before][tag] if before is not None else 0.0) for tag, s in enumerate(score)]
                continue
            came = [max(range(3), key=lambda t: total[t] + moves[t][tag]) for tag in range(3)]
            total = [total[t] + moves[t][tag] + score[tag] for tag, t in enumerate(came)]
            back.append(came)
        if after is not None:
            total = [t + moves[tag][after] for tag, t in enumerate(total)]
        tags = [max(range(3), key=total.__getitem__)]
        for came in reversed(back):
            tags.append(came[tags[-1]])
        return tags[::-1]


#: Kinds of characters in a word, as :func:`shape` gives them.
WORD_KINDS = {"a", "A", "Aa"}


def word_before(is_word: np.ndarray) -> np.ndarray:
    """For each token the place of the last word before it, or -1 if there is none within reach."""
    at = np.arange(len(is_word))
    last = np.concatenate([[-1], np.maximum.accumulate(np.where(is_word, at, -1))[:-1]]) if len(at) else at
    return np.where(at - last <= REACH, last, -1)


class Tagger(dict):
    """Tags texts.  For each token it keeps the number of its shape and the row of the word, as one number."""

    def __init__(self, model: ConditionalRandomField):
        super().__init__()
        self.model, self.slack = model, model.slack()
        self.shapes: dict[tuple, int] = {}
        self.shape_scores, self.is_word = np.zeros((1 << 10, 3)), np.zeros(1 << 10, dtype=bool)

    def __missing__(self, token: str) -> int:
        look = shape(token)
        number = self.shapes.setdefault(look, len(self.shapes))
        if number == len(self.shape_scores):
            self.shape_scores, self.is_word = (np.concatenate([a, np.zeros_like(a)]) for a in (self.shape_scores, self.is_word))
        if number == len(self.shapes) - 1:
            self.shape_scores[number] = self.model.weights[shape_rows(look)].sum(0)
            self.is_word[number] = look[1] in WORD_KINDS
        value = self[token] = number * WORD_ROWS + word_row(token)
        return value

    def token_scores(self, text: str, tokens: list[str]) -> np.ndarray:
        """Scores of the three tags for each token."""
        if len(self) > REMEMBERED:
            self.clear()
        both = np.fromiter(map(self.__getitem__, tokens), np.int64, len(tokens))
        numbers, words = both // WORD_ROWS, both & WORD_ROWS - 1
        weights = self.model.weights
        scores = self.shape_scores[numbers] + weights[text_row(text, tokens)]
        scores[1:] += weights[words[:-1]]
        scores[:-1] += weights[AFTER + words[1:]]
        last = word_before(self.is_word[numbers])
        return scores + weights[np.where(last >= 0, LAST_WORD + words[last], NOTHING)] if len(tokens) else scores

    def tags(self, scores: np.ndarray) -> np.ndarray:
        """The best tags of all tokens."""
        tags = np.full(len(scores), OUTSIDE)
        unsure = np.flatnonzero(scores[:, OUTSIDE] - scores[:, 1:].max(1) <= self.slack) if len(scores) else []
        if len(unsure):
            for run in np.split(unsure, np.flatnonzero(np.diff(unsure) > 1) + 1):
                first, last = run[0], run[-1] + 1
                tags[first:last] = self.model.best(scores[first:last], OUTSIDE if first else None, OUTSIDE if last < len(scores) else None)
        return tags

    def spans(self, text: str) -> list[tuple[int, int]]:
        """Start and end of each secret in a text."""
        tokens = TOKEN.findall(text)
        scores = self.token_scores(text, tokens)
        tags = self.tags(scores)
        if not tags.any():
            return []
        # A secret starts at each beginning and wherever plain text ends.
        edges = np.flatnonzero(np.diff(np.r_[False, tags != OUTSIDE, False]) | np.r_[tags == BEGIN, False])
        places, found = [(m.start(), m.end()) for m in TOKEN.finditer(text)], []
        for first, last in zip(edges, edges[1:]):
            if tags[first] != OUTSIDE and self.model.lead(scores[first:last], tags[first:last]) >= CAUTION:
                start, end = places[first][0], places[last - 1][1]
                if found and found[-1][1] == start:  # one secret in two pieces
                    start = found.pop()[0]
                found.append((start, end))
        # A secret is one piece of some length; a short or broken one is a mistake of the model.
        return [(a, b) for a, b in found if b - a >= MIN_TAGGED and not re.search(r"\s", text[a:b])]


def _made_up_setting(rng: random.Random) -> tuple[str, int, int]:
    """A line that sets something to a random value, and where in it a secret lies (both 0: nowhere).

    Values are drawn at random; none is or was in use."""
    draw = lambda letters, n: "".join(rng.choices(letters, k=n))
    alnum, secret = string.ascii_letters + string.digits, rng.random() < 0.6
    if secret:
        name = rng.choice(SECRET_NAMES)
        value = rng.choice([lambda: draw("0123456789abcdef", rng.choice([32, 40, 64])), lambda: draw(alnum, rng.randint(16, 48)),
                            lambda: draw(alnum + "+/", rng.randint(24, 60)) + "=" * rng.randint(0, 2),
                            lambda: f"{draw(string.ascii_lowercase, rng.randint(2, 4))}_{draw(alnum, rng.randint(20, 40))}",
                            lambda: draw(alnum, rng.randint(4, 8)) + rng.choice("!#%-_.") + draw(alnum, rng.randint(3, 8))])()
    else:
        name = rng.choice(PLAIN_NAMES)
        value = rng.choice([lambda: draw(string.digits, rng.randint(1, 16)), lambda: ".".join(draw(string.digits, rng.randint(1, 2)) for _ in "abc"),
                            lambda: f"20{draw('012', 2)}-{draw('1', 2)}-{draw('12', 2)}", lambda: draw(string.ascii_lowercase, rng.randint(3, 14)),
                            lambda: f"https://{draw(string.ascii_lowercase, 8)}.example/{draw(string.ascii_lowercase, 9)}",
                            lambda: f"{draw(string.ascii_lowercase, 6)}@example.com"])()
    mark = rng.choice([" = ", "=", ": ", ":", " "]) if secret else rng.choice([" = ", "=", ": ", " "])
    quote = rng.choice(['"', "'", "", ""])
    start = len(name) + len(mark) + len(quote)
    return f"{name}{mark}{quote}{value}{quote}", start if secret else 0, start + len(value) if secret else 0


def _example(passage: str, rng: random.Random) -> tuple[str, list[tuple[int, int]]]:
    """A passage with two made-up settings among its words, and the places of all secrets in it."""
    secrets: list[tuple[int, int]] = []
    for _ in range(2):
        at = passage.find(" ", rng.randint(0, len(passage))) + 1
        line, start, end = _made_up_setting(rng)
        secrets = [(a + len(line) + 1, b + len(line) + 1) if a >= at else (a, b) for a, b in secrets]
        passage = f"{passage[:at]}{line} {passage[at:]}"
        if end:
            secrets.append((at + start, at + end))
    return passage, secrets + [(start, end) for _, _, end, start in known_secrets(passage)]


def fit(passages: list[str], rounds: int = 40, step: float = 0.1, decay: float = 2e-4, seed: int = 3) -> ConditionalRandomField:
    """Fit on passages of ordinary text, with made-up settings set among their words.

    Secrets in the passages are labelled by the known patterns.  The likelihood of the tags is raised with Adam."""
    rng = random.Random(seed)
    rows, labels, ends = [], [], [0]
    for text, secrets in (_example(p, rng) for p in passages or [""] * 50):
        found = list(TOKEN.finditer(text))
        tokens = [m[0] for m in found]
        looks, words = [shape(t) for t in tokens], [word_row(t) for t in tokens]
        last = word_before(np.array([look[1] in WORD_KINDS for look in looks]))
        for i, look in enumerate(looks):
            rows.append([*shape_rows(look), text_row(text, tokens), BEFORE + words[i - 1] if i else NOTHING,
                         AFTER + words[i + 1] if i + 1 < len(words) else NOTHING, LAST_WORD + words[last[i]] if last[i] >= 0 else NOTHING])
        own = [OUTSIDE] * len(tokens)
        for start, end in secrets:
            inside = [i for i, m in enumerate(found) if m.start() < end and m.end() > start]
            for i in inside:
                own[i] = BEGIN if i == inside[0] else INSIDE
        labels += own
        ends.append(len(labels))
    x, y, sizes = np.array(rows), np.array(labels), np.diff(ends)
    real = np.arange(max(sizes)) < sizes[:, None]
    true_moves, next_to = np.zeros((3, 3)), np.delete(np.arange(len(y) - 1), np.array(ends[1:-1], dtype=np.int64) - 1)
    np.add.at(true_moves, (y[next_to], y[next_to + 1]), 1)
    model = {"weights": np.zeros((NOTHING + 1, 3)), "moves": np.zeros((3, 3))}
    mean, square = {k: 0.0 for k in model}, {k: 0.0 for k in model}
    for t in range(1, rounds + 1):
        scores = np.zeros((*real.shape, 3))
        scores[real] = model["weights"][x].sum(1)
        shares, moves = _expected(scores, model["moves"], real[..., None])
        wrong = np.repeat(shares[real] - np.eye(3)[y], x.shape[1], axis=0)
        grad = {"weights": np.stack([np.bincount(x.ravel(), wrong[:, tag], NOTHING + 1) for tag in range(3)], 1), "moves": moves - true_moves}
        for k in model:
            g = grad[k] / len(sizes) + decay * model[k]
            mean[k], square[k] = 0.9 * mean[k] + 0.1 * g, 0.99 * square[k] + 0.01 * g * g
            model[k] = model[k] - step * (mean[k] / (1 - 0.9**t)) / (np.sqrt(square[k] / (1 - 0.99**t)) + 1e-6)
        model["weights"][NOTHING] = 0
    return ConditionalRandomField(model["weights"], model["moves"])


def _expected(scores: np.ndarray, moves: np.ndarray, real: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """How likely each tag of each token is, and how often each tag is expected after another, over all texts.

    Forward and backward sums run over all texts at once; tokens that only fill up a short text change nothing."""
    n = scores.shape[1]
    peak = scores.max(2, keepdims=True)
    own, step = np.exp(scores - peak), np.exp(moves)
    ahead, back = np.empty_like(own), np.ones_like(own)
    ahead[:, 0] = own[:, 0] / own[:, 0].sum(1, keepdims=True)
    for i in range(1, n):
        new = (ahead[:, i - 1] @ step) * own[:, i]
        ahead[:, i] = np.where(real[:, i] > 0, new / new.sum(1, keepdims=True), ahead[:, i - 1])
    for i in range(n - 2, -1, -1):
        new = (own[:, i + 1] * back[:, i + 1]) @ step.T
        back[:, i] = np.where(real[:, i + 1] > 0, new / new.sum(1, keepdims=True), 1.0)
    shares = ahead * back
    pairs = ahead[:, :-1, :, None] * step * (own * back)[:, 1:, None, :]
    pairs *= (real[:, 1:] / pairs.sum((2, 3), keepdims=False)[..., None])[..., None]
    return shares / shares.sum(2, keepdims=True), pairs.sum((0, 1))


def train(docs: DataFrame, passages: int = FIT_PASSAGES) -> ConditionalRandomField:
    """Fit on one passage of each of so many documents, those with the smallest keyed hashes."""
    place = F.pmod(F.xxhash64("doc_id", F.lit(1)), F.greatest(F.length("text") - PASSAGE_CHARS, F.lit(1))) + 1
    sample = (docs.where("text IS NOT NULL").select(F.xxhash64("doc_id").alias("key"), F.substring("text", place.cast("int"), PASSAGE_CHARS).alias("text"))
              .orderBy("key", "text").limit(passages).collect())
    return fit([r["text"] for r in sample])


def scan_secrets(docs: DataFrame, model: ConditionalRandomField) -> DataFrame:
    """One row per row of ``docs``: doc_id and ``spans``, an array of (kind, start, end) in characters, by start.

    Kinds ``assign``, ``access`` and ``hex`` are known patterns; an ``assign`` span starts with the
    name before the secret.  ``tagged`` spans are found by the model, where no known pattern overlaps.
    Whole texts are scanned; null and empty ones have no spans.  Other columns are not read."""
    layout = "array<struct<kind:string,start:int,end:int>>"

    @F.pandas_udf(layout)
    def scan(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        tagger = Tagger(model)
        for part in texts:
            yield pd.Series([_all_spans(tagger, t or "") for t in part], dtype=object)

    return docs.select("doc_id", scan("text").alias("spans"))


def _all_spans(tagger: Tagger, text: str) -> list[dict]:
    spans = [(kind, start, end) for kind, start, end, _ in known_secrets(text)]
    spans += [(TAGGED, a, b) for a, b in tagger.spans(text) if not any(a < end and start < b for _, start, end in spans)]
    return [dict(zip(("kind", "start", "end"), s)) for s in sorted(spans, key=lambda s: (s[1], KINDS.index(s[0])))]


def scan_document_secrets(spark: SparkSession, base: str) -> DataFrame:
    """Secrets in every document: counts of the known kinds, a digest of their places, and all places."""
    docs = read(spark, base, "documents")
    found = scan_secrets(docs, train(docs))
    many = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    return found.select("doc_id", *map(many, KINDS[:-1]), F.sha2(listed(F.filter("spans", lambda s: s["kind"] != TAGGED)), 256).alias("base_sha256"),
                        listed("spans").alias("spans"))
