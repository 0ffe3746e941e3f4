"""Token ids of many texts, each distinct piece between white space encoded once.

Texts come one by one or, for less work per piece, as whole Arrow arrays.
"""

from __future__ import annotations

import json
import os
import re
import unicodedata
from collections.abc import Callable, Iterator
from functools import lru_cache
from struct import pack

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex

#: What separates pieces of text for the tokenizer, as Unicode's White_Space property has it.
WHITE_SPACE = r"\t\n\x0b\x0c\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
#: Distinct pieces whose ids a Python worker keeps; when full, it starts anew from those in use.
KEPT_PIECES = 700_000
#: Distinct words whose ids a Python worker keeps at a time, besides those used before.
KEPT_WORDS = 250_000
#: Longer pieces hardly repeat and are not kept.
LONG_PIECE = 60
#: Texts of about so many bytes are encoded together.
TOGETHER = 1 << 24
#: Marks where a piece ends among the ids of many; no vocabulary is so large.
PIECE_END = 0xFFFFFFFF

_gap = re.compile(f"[{WHITE_SPACE}]+")
_separators = re.compile("[\x1c-\x1f]")


def pieces_of(text: str) -> list[str]:
    """The text cut at white space, which no token of the vocabulary spans."""
    return _gap.split(text) if _separators.search(text) else text.split()


class Recent(dict):
    """A memory of computed values that keeps those used of late and stays bounded."""

    def __init__(self, size: int):
        self.size, self.older = size, {}

    def __missing__(self, key):
        return self.older.get(key)

    def keep(self, key, value) -> None:
        if len(self) >= self.size:
            self.older = dict(self)
            self.clear()
        self[key] = value


def byte_letters() -> dict[int, str]:
    """The printable letter that stands for each byte in a byte-level vocabulary."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = (b for b in range(256) if b not in plain)
    return {b: chr(b) for b in plain} | {b: chr(256 + n) for n, b in enumerate(others)}


def word_finder(pattern: str) -> Callable[[str], list[str]]:
    """Finds the words that a vocabulary encodes one by one, in lower case and composed form.

    ``pattern`` is the vocabulary's own. Plain ASCII, which is most text, needs no Unicode classes.
    """
    full = regex.compile(pattern)
    plain = re.compile(pattern.replace(r"\p{L}", "a-z").replace(r"\p{N}", "0-9"), re.ASCII)

    def words_of(piece: str) -> list[str]:
        if piece.isascii():
            return plain.findall(piece.lower())
        composed = unicodedata.normalize("NFC", piece)
        # The vocabulary lowers letters one by one; a whole string differs from that in a final sigma only.
        return full.findall("".join([c.lower() for c in composed]) if "Σ" in composed else composed.lower())

    return words_of


class PieceEncoder:
    """Encodes texts piece by piece and remembers what it has encoded."""

    def __init__(self, encode_pieces: Callable[[list[str]], list[bytes]]):
        self.encode_pieces, self.known = encode_pieces, {}

    def encode(self, text: str) -> bytes:
        """The ids of a text as little-endian unsigned 32-bit integers."""
        pieces = pieces_of(text)
        if new := list(set(pieces).difference(self.known)):
            if len(self.known) + len(new) > KEPT_PIECES:
                self.known = {p: self.known[p] for p in set(pieces).intersection(self.known)}
            self.known.update(zip(new, self.encode_pieces(new), strict=True))
        ids = b"".join(map(self.known.__getitem__, pieces))
        for p in new:
            if len(p) > LONG_PIECE:
                del self.known[p]
        return ids


class WordIds(Recent):
    """The ids of words, worked out where they are not remembered; a line feed ends a piece."""

    def __init__(self, size: int, ids_of: Callable[[str], bytes]):
        super().__init__(size)
        self.ids_of = ids_of

    def __missing__(self, word: str) -> bytes:
        ids = self.older.get(word)
        if ids is None:
            ids = pack("<I", PIECE_END) if word == "\n" else self.ids_of(word)
        if len(word) <= LONG_PIECE:
            self.keep(word, ids)
        return ids


class BatchEncoder(PieceEncoder):
    """Encodes arrays of texts too: Arrow finds their distinct pieces, and one search finds the words of all these.

    ``words_of`` gives the words of a text and its line feeds, ``words`` the ids of each.
    """

    def __init__(self, encode_pieces: Callable[[list[str]], list[bytes]], words_of: Callable[[str], list[str]], words: WordIds):
        super().__init__(encode_pieces)
        self.words_of, self.words = words_of, words

    def encode_all(self, texts: pa.Array) -> Iterator[bytes]:
        """The ids of each text, as ``encode`` gives them."""
        ends, at = np.cumsum(pc.binary_length(texts).to_numpy(), dtype=np.int64), 0
        while at < len(texts):
            before = ends[at - 1] if at else 0
            after = max(at + 1, int(np.searchsorted(ends, before + TOGETHER, "right")))
            pieces = pc.ascii_split_whitespace(texts[at:after])
            found = pieces.values.dictionary_encode()
            ids = self._ids_of_distinct(found.dictionary).take(found.indices)
            by_text = pa.ListArray.from_arrays(pieces.offsets, ids)
            yield from pc.binary_join(by_text, pa.scalar(b"", ids.type)).to_pylist()
            at = after

    def _ids_of_distinct(self, pieces: pa.Array) -> pa.Array:
        special = pc.match_substring(pieces, "<|").to_numpy(zero_copy_only=False)  # may hold special tokens
        plain = pc.string_is_ascii(pieces).to_numpy(zero_copy_only=False)  # words are found faster in these alone
        groups = [np.flatnonzero(chosen) for chosen in (plain & ~special, ~plain & ~special, special)]
        *together, alone = (pieces.take(pa.array(g)) for g in groups)
        ids = [*map(self._ids_together, together), pa.array(self.encode_pieces(alone.to_pylist()), pa.large_binary())]
        return pa.concat_arrays(ids).take(pa.array(np.argsort(np.concatenate(groups))))

    def _ids_together(self, pieces: pa.Array) -> pa.Array:
        one_list = pa.ListArray.from_arrays(pa.array([0, len(pieces)], pa.int32()), pieces)
        lines = pc.binary_join(one_list, pa.scalar("\n", pieces.type))[0].as_py()
        ids = np.frombuffer(b"".join(map(self.words.__getitem__, self.words_of(lines + "\n"))), "<u4")
        is_end = ids == PIECE_END
        ends = np.flatnonzero(is_end)
        offsets = np.concatenate([[0], 4 * (ends - np.arange(len(ends)))]).astype(np.int64)
        return pa.Array.from_buffers(pa.large_binary(), len(pieces), [None, pa.py_buffer(offsets), pa.py_buffer(ids[~is_end])])


@lru_cache(maxsize=2)
def library_encoder(path: str) -> BatchEncoder:
    """The tokenizers library over a vocabulary file that drops white space, once per Python worker."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # Spark runs a worker per core
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(path)
    tokenizer.no_truncation()
    tokenizer.no_padding()

    pattern = json.loads(tokenizer.pre_tokenizer.__getstate__())["pretokenizers"][0]["pattern"]["Regex"]
    words_of = word_finder(rf"{pattern}|\n")
    letters, merge = byte_letters(), tokenizer.model.tokenize

    def word_ids(word: str) -> bytes:
        # The merges alone take half the time that the library needs for a text of one word.
        plain = word.isascii() and word.isprintable()
        ids = [t.id for t in merge(word if plain else word.encode().decode("latin-1").translate(letters))]
        return pack(f"<{len(ids)}I", *ids)

    words = WordIds(KEPT_WORDS, word_ids)
    # Arrays leave the memory of pieces unused, so there is room for more words.
    many_words = WordIds(2 * KEPT_WORDS, word_ids)

    def piece_ids(piece: str) -> bytes:
        if "<|" in piece:  # may hold a special token
            ids = tokenizer.encode(piece, add_special_tokens=False).ids
            return pack(f"<{len(ids)}I", *ids)
        return b"".join(map(words.__getitem__, words_of(piece)))

    return BatchEncoder(lambda pieces: [piece_ids(p) for p in pieces], words_of, many_words)


class EndedEncoder:
    """Encodes texts by a vocabulary file and adds an id at the end of each."""

    def __init__(self, vocabulary: str, end_id: int):
        self.vocabulary, self.end = vocabulary, end_id.to_bytes(4, "little")

    def __call__(self, text: str) -> bytes:
        return library_encoder(self.vocabulary).encode(text) + self.end

    def encode_all(self, texts: pa.Array) -> Iterator[bytes]:
        """The ids of each text of an array."""
        return (ids + self.end for ids in library_encoder(self.vocabulary).encode_all(texts))


def ended_encoder(vocabulary: str, end_id: int) -> EndedEncoder:
    """Encodes a text by a vocabulary file and adds an id at its end."""
    return EndedEncoder(vocabulary, end_id)
