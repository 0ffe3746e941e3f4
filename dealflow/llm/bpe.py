"""Byte-pair encoding by dynamic programming over prefixes, and decoding.

The merges of a word are never replayed. For every prefix of a word exactly one token can
be the last one of its encoding, so the encoder stores that token per prefix: an automaton
over the vocabulary, whose suffix links list every token that ends at a position, proposes
candidates, and a candidate fits if it and the last token of the prefix before it keep
apart when merged on their own. Following the stored tokens back from the end gives the ids.
"""

from __future__ import annotations

import json
import re
from functools import lru_cache
from hashlib import sha256
from struct import pack

import ahocorasick
import numpy as np
from pyspark.sql import DataFrame, SparkSession

from dealflow.llm.tokens import KEPT_WORDS, PieceEncoder, Recent, byte_letters, word_finder
from dealflow.llm.texts import default_vocabulary, id_and_text, map_batches, read_documents

END = "</w>"


class WordBpe:
    """Encoder and decoder of a vocabulary file whose tokens mark the ends of words."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as f:
            content = json.load(f)
        vocab, merges = content["model"]["vocab"], content["model"]["merges"]
        self.letters = byte_letters()
        self.special = {t["content"]: t["id"] for t in content["added_tokens"]}
        self.marker = re.compile("|".join(map(re.escape, self.special))) if self.special else None
        self.words_of = word_finder(content["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"])
        self.texts = {n: token for token, n in vocab.items()} | {n: t for t, n in self.special.items()}
        ids = {self._symbols(token): n for token, n in vocab.items()}
        # Ids of two neighbours, as one number, to the rank of their merge; each token to its two parts.
        self.rank: dict[int, int] = {}
        self.parts: dict[int, tuple[int, int, int]] = {}
        for rank, merge in enumerate(merges):
            left, right = (ids[self._symbols(m)] for m in merge)
            self.rank[left << 32 | right] = rank
            self.parts[ids[self._symbols("".join(merge))]] = (left, right, rank)
        self.edges = {True: {}, False: {}}
        self.apart: dict[int, bool] = {}
        self.automaton = ahocorasick.Automaton()
        for symbols, n in ids.items():
            if n not in self.parts or self._joins_at(*self.parts[n][:2]) == self.parts[n][2]:
                self.automaton.add_word(symbols, (n, len(symbols)))
        self.automaton.make_automaton()
        self.words = Recent(KEPT_WORDS)
        self.encode = PieceEncoder(lambda pieces: [self._piece_ids(p) for p in pieces]).encode

    @staticmethod
    def _symbols(token: str) -> str:
        """The token with the letter that ends a word as a symbol of its own: its code point plus 2,000."""
        word = token.removesuffix(END)
        return word if word == token or not word else word[:-1] + chr(ord(word[-1]) + 2000)

    def _edge(self, token: int, right: bool) -> list[tuple[int, int]]:
        """What stands at one edge of the token while it is merged: (id, rank of the merge that ends it)."""
        known = self.edges[right]
        if token not in known:
            if token in self.parts:
                inner = self._edge(self.parts[token][right], right)
                known[token] = [*inner[:-1], (inner[-1][0], self.parts[token][2]), (token, len(self.rank))]
            else:
                known[token] = [(token, len(self.rank))]
        return known[token]

    def _joins_at(self, left: int, right: int) -> int | None:
        """The rank of the merge that first joins two neighbouring tokens across their border, if one does.

        Merges run in order of rank. Until the border is crossed, each side is merged as if
        alone, so only what stands at its edge matters. Of equal pairs the left one goes first.
        """
        ends, starts, i, j = self._edge(left, True), self._edge(right, False), 0, 0
        while True:
            (a, a_until), (b, b_until) = ends[i], starts[j]
            rank = self.rank.get(a << 32 | b)
            if rank is not None and rank < a_until and rank <= b_until:
                return rank
            if i + 1 == len(ends) and j + 1 == len(starts):
                return None
            if a_until <= b_until:
                i += 1
            else:
                j += 1

    def _fill_last(self, end: int, ending: list, last: list) -> None:
        """Store the last token of the prefix that ends at ``end``, and of those it rests on."""
        for token, length in ending[end]:
            before = end - length
            if before >= 0:
                if last[before] is None:
                    self._fill_last(before, ending, last)
                pair = last[before][0] << 32 | token
                fits = self.apart.get(pair)
                if fits is None:
                    if len(self.apart) > 2 * KEPT_WORDS:
                        self.apart.clear()
                    fits = self.apart[pair] = self._joins_at(last[before][0], token) is None
                if not fits:
                    continue
            last[end] = (token, length)
            return

    def _word_ids(self, word: str) -> bytes:
        symbols = word.encode().decode("latin-1").translate(self.letters)
        symbols = symbols[:-1] + chr(ord(symbols[-1]) + 2000)
        ending = [[] for _ in symbols]
        for end, token in self.automaton.iter(symbols):
            ending[end].append(token)
        last = [None] * len(symbols)
        # The end asks for the prefixes it needs; in a long word all are filled in order, to keep recursion flat.
        for end in range(len(symbols)) if len(symbols) > 300 else (len(symbols) - 1,):
            self._fill_last(end, ending, last)
        ids, at = [], len(symbols) - 1
        while at >= 0:
            token, length = last[at]
            ids.append(token)
            at -= length
        ids.reverse()
        return pack(f"<{len(ids)}I", *ids)

    def _plain_ids(self, text: str) -> bytes:
        ids = b""
        for word in self.words_of(text):
            known = self.words[word]
            if known is None:
                known = self._word_ids(word)
                if len(word) < 50:
                    self.words.keep(word, known)
            ids += known
        return ids

    def _piece_ids(self, piece: str) -> bytes:
        if "<" not in piece or not self.marker:
            return self._plain_ids(piece)
        ids, at = [], 0
        for m in self.marker.finditer(piece):
            ids += [self._plain_ids(piece[at : m.start()]), pack("<I", self.special[m[0]])]
            at = m.end()
        return b"".join([*ids, self._plain_ids(piece[at:])])

    def decode(self, ids: bytes) -> str:
        """The text of ids as the vocabulary spells them, tokens joined by single spaces."""
        return " ".join(map(self.texts.__getitem__, np.frombuffer(ids, "<u4").tolist()))


@lru_cache(maxsize=2)
def word_bpe(path: str) -> WordBpe:
    """The encoder of a vocabulary file, read once per Python worker."""
    return WordBpe(path)


def encode_documents(docs: DataFrame, vocabulary: str) -> DataFrame:
    """``doc_id``, ``ids`` (little-endian unsigned 32-bit) and ``decoded`` text of each document.

    A null text is encoded as an empty one, which has no ids. Repeated rows each give a row;
    other columns of ``docs`` are not read.
    """

    def convert(batch: dict) -> dict:
        bpe = word_bpe(vocabulary)
        ids = [bpe.encode(t) for t in batch["text"]]
        return {"doc_id": batch["doc_id"], "ids": ids, "decoded": [bpe.decode(i) for i in ids]}

    return map_batches(id_and_text(docs), convert, "doc_id long, ids binary, decoded string")


def encoding_report(spark: SparkSession, base_dir: str, vocabulary: str | None = None) -> DataFrame:
    """Token count and digests of the ids and the decoded text of every document."""
    path = vocabulary or default_vocabulary()

    def convert(batch: dict) -> dict:
        bpe = word_bpe(path)
        ids = [bpe.encode(t) for t in batch["text"]]
        return {
            "doc_id": batch["doc_id"],
            "n_tokens": [len(i) // 4 for i in ids],
            "ids_sha256": [sha256(i).hexdigest() for i in ids],
            "decoded_sha256": [sha256(bpe.decode(i).encode()).hexdigest() for i in ids],
        }

    docs = id_and_text(read_documents(spark, base_dir))
    return map_batches(docs, convert, "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string")
