"""SentencePiece encoding and decoding for merge-type vocabularies.

A merge-type (BPE) encoding of a text has one last token for each prefix of the
text, and two neighbouring tokens of an encoding always form the encoding of
their own joined text.  So the encoder keeps a table with the last token of
every prefix: an automaton lists the vocabulary pieces that end at a position,
and the right one is the piece compatible with the last token before it.  Ids
are then read off the table backwards.  Work per character is bounded and no
merge queue is kept.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache

import ahocorasick
import numpy as np
import pandas as pd
import sentencepiece
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from crease.llm.tables import read, tokenizer_file

VOCABULARY = "piece_bpe_32k.model"
SPACE = "▁"
#: Chunks of text whose ids a task remembers; the memory is emptied when full.
REMEMBERED = 400_000


class PrefixTableEncoder(dict):
    """Ids of a chunk of text, as little-endian unsigned 32-bit integers, by chunk.

    Chunks are looked up like dictionary keys and encoded when first seen."""

    def __init__(self, model: bytes):
        super().__init__()
        self.library = sentencepiece.SentencePieceProcessor(model_proto=model)
        size = self.library.get_piece_size()
        plain = [i for i in range(size) if not (self.library.is_control(i) or self.library.is_unknown(i)
                                                or self.library.is_byte(i) or self.library.is_unused(i))]
        # Pieces merge in descending order of score; of equal scores, the leftmost place comes first.
        scores = {s: r for r, s in enumerate(sorted({self.library.get_score(i) for i in plain}, reverse=True))}
        names = {i: self.library.id_to_piece(i) for i in plain}
        self.never = len(scores)
        self.order = {names[i]: scores[self.library.get_score(i)] for i in plain if len(names[i]) > 1}
        code = lambda i: i.to_bytes(4, "little")
        self.codes = {name: code(i) for i, name in names.items()}
        self.byte_codes = [code(self.library.piece_to_id(f"<0x{b:02X}>")) for b in range(256)]
        self.ends = code(self.library.bos_id()), code(self.library.eos_id())
        self.halves = {p: self._halves(p) for p in sorted(self.order, key=len)}
        ranks = Counter(self.order.values())
        self.tied = {p for p, r in self.order.items() if ranks[r] > 1}
        self.known = {p for p in self.codes if len(p) == 1}
        self.unknown = re.compile("([^" + re.escape("".join(sorted(self.known))) + "]+)")
        self.automaton = ahocorasick.Automaton()
        for piece in self.codes:
            if len(piece) == 1 or self.halves[piece]:
                self.automaton.add_word(piece, (len(piece), piece))
        self.automaton.make_automaton()
        # Marks that no piece holds behind another character: a text may be cut before them.
        inner = {b for piece in self.codes for a, b in zip(piece, piece[1:]) if a != b}
        marks = re.escape("".join(m for m in ".,;:!?" if m not in inner)) or "\n"
        self.chunks = re.compile(f" *[^ \n{marks}]+|[{marks}][^ \n{marks}]*|\n| +")
        self.compatible = lru_cache(maxsize=200_000)(self._compatible)

    def _merge(self, parts: list[str], most: int, down_to: int = 1) -> list[str]:
        """Merge neighbours as long as their joined piece ranks ``most`` or before, best rank first."""
        while len(parts) > down_to:
            ranks = [self.order.get(a + b, most + 1) for a, b in zip(parts, parts[1:])]
            best = min(ranks)
            if best > most:
                break
            at = ranks.index(best)
            parts[at:at + 2] = [parts[at] + parts[at + 1]]
        return parts

    def _halves(self, piece: str) -> tuple[str, ...] | None:
        """The two pieces whose merge makes ``piece``; None if merging never gets there."""
        parts = self._merge(list(piece), self.order[piece], down_to=2)
        return tuple(parts) if len(parts) == 2 else None

    def _compatible(self, left: str, right: str) -> bool:
        """Whether the joined text of two pieces is encoded as these two pieces.

        Their merges are undone, latest first.  Each step shows the two symbols that
        touched at the border for a while; had the border pair a merge that came
        before the end of that while, the border would have been merged away."""
        end = self.never
        if left in self.tied and right[0] == left[-1]:
            # Runs of one character whose pieces all rank the same have no latest merge.
            return self._merge(list(left + right), end) == [left, right]
        while True:
            if self.order.get(left + right, end) < end:
                return False
            a, b = self.order.get(left, -1), self.order.get(right, -1)
            if a < 0 and b < 0:
                return True
            if a > b:
                end, left = a, self.halves[left][1]
            else:  # of equal merges the one further left comes first: the border before the right piece
                end, right = b + 1, self.halves[right][0]

    def _from_table(self, text: str) -> list[bytes]:
        """Ids of a text of known characters, read off its prefix table."""
        last = [""] * (len(text) + 1)
        compatible = self.compatible
        for end, (size, piece) in self.automaton.iter(text):
            end += 1
            if not last[end] and (end == size or compatible(last[end - size], piece)):
                last[end] = piece
        back, ids = len(text), []
        while back:
            ids.append(self.codes[last[back]])
            back -= len(last[back])
        return ids[::-1]

    def __missing__(self, chunk: str) -> bytes:
        ids: list[bytes] = []
        text = chunk.replace(" ", SPACE)
        # Characters outside the vocabulary never merge and are spelt in bytes.
        for i, run in enumerate([text] if self.known.issuperset(text) else self.unknown.split(text)):
            ids += [self.byte_codes[b] for b in run.encode("utf-8", "replace")] if i % 2 else self._from_table(run)
        if len(self) >= REMEMBERED:
            self.clear()
        value = self[chunk] = b"".join(ids)
        return value

    def encode(self, text: str | None) -> bytes:
        """Ids of a whole text between the begin and end ids (null: empty).

        The text is cut where no piece goes on, before spaces, line ends and some
        marks, so that repeated words are encoded once."""
        text = f" {text}".replace(SPACE, " ") if text else ""
        return b"".join([self.ends[0], *map(self.__getitem__, self.chunks.findall(text)), self.ends[1]])


@lru_cache(maxsize=1)
def _encoder(model: bytes) -> PrefixTableEncoder:
    return PrefixTableEncoder(model)


def code_texts(text: Column, model: bytes) -> Column:
    """Whole texts as ``ids`` (binary, each a little-endian unsigned 32-bit integer) and the text ``decoded`` from them.

    Ids equal those of the sentencepiece library with begin and end ids.  Null and empty texts give
    these two alone and decode to an empty text.  Both are made in one step, so that a task has one Python worker."""

    @F.pandas_udf("ids binary, decoded string")
    def code(texts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        encoder = _encoder(model)
        for part in texts:
            ids = [encoder.encode(t) for t in part]
            yield pd.DataFrame({"ids": ids, "decoded": [encoder.library.decode(np.frombuffer(i, dtype="<u4").tolist()) for i in ids]})

    return code(text)


def tokenize(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """One row per row of ``docs``: doc_id, ids (binary), n_tokens and the decoded text.

    Only ``doc_id`` and ``text`` are read; other columns, whatever their names, are left out."""
    coded = docs.select("doc_id", code_texts(F.col("text"), tokenizer_file(VOCABULARY, tokenizer_dir)).alias("coded"))
    return coded.select("doc_id", "coded.ids", (F.length("coded.ids") / 4).cast("long").alias("n_tokens"), "coded.decoded")


def encode_documents(spark: SparkSession, base: str) -> DataFrame:
    """Encode and decode every document: doc_id, n_tokens and digests of the ids and the decoded text."""
    coded = tokenize(read(spark, base, "documents"))
    return coded.select("doc_id", "n_tokens", F.sha2("ids", 256).alias("ids_sha256"),
                        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"))
