"""Token encoders against the tokenizers library, token files by round trip, packing by its rules."""

from __future__ import annotations

import hashlib
import random
import zlib

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from dealflow.llm import tokens
from dealflow.llm.bpe import encode_documents, encoding_report, word_bpe
from dealflow.llm.packing import GROUPS, PackingPlan, pack_documents
from dealflow.llm.texts import default_vocabulary
from dealflow.llm.token_files import LANES, RangeCoder, read_token_files, shares_of, token_file_report, write_token_files
from dealflow.llm.tokens import ended_encoder, library_encoder
from tests.llm.conftest import prose

LETTERS = "aabehnto  '’.,!?-ÀéßΣσςİıǅ日本語한국กำ́​\x1c\x1d\x85\xa0 0½²ⅷ😀<|>*#_\t\n"


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(default_vocabulary())


def ids_of(data: bytes) -> list[int]:
    return np.frombuffer(data, "<u4").tolist()


def test_encoders_match_library(library):
    draw = random.Random(7)
    texts = ["".join(draw.choices(LETTERS, k=draw.randint(0, 40))) for _ in range(5000)]
    texts += ["<|endoftext|>", "a<|startoftext|>B <|endoftext|>", "I'LL we've", "a" * 5000, prose(1, 500), "x" * 70 + " " + "x" * 70]
    for text in texts:
        expected = library.encode(text, add_special_tokens=False).ids
        own = word_bpe(default_vocabulary())
        assert ids_of(own.encode(text)) == expected, text
        assert ids_of(library_encoder(default_vocabulary()).encode(text)) == expected, text
        assert own.decode(own.encode(text)) == library.decode(expected, skip_special_tokens=False)


@pytest.mark.parametrize("kind", [pa.string(), pa.large_string()])
def test_arrays_match_library(library, monkeypatch, kind):
    """Whole arrays give the same ids, also when cut into small parts and with little memory of words."""
    monkeypatch.setattr(tokens, "TOGETHER", 2000)
    encoder = library_encoder(default_vocabulary())
    monkeypatch.setattr(encoder.words, "size", 50)
    draw = random.Random(8)
    texts = ["".join(draw.choices(LETTERS, k=draw.randint(0, 40))) for _ in range(2000)]
    texts += ["", " \t ", "<|endoftext|>", "a<|startoftext|>B <|ENDOFTEXT|>", "a" * 5000, prose(1, 500), ""]
    found = list(encoder.encode_all(pa.array(texts, kind)))
    assert [ids_of(f) for f in found] == [library.encode(t, add_special_tokens=False).ids for t in texts]
    assert list(encoder.encode_all(pa.array([], kind))) == []


def test_token_files_search_repeated_pieces_once(monkeypatch):
    """The words of a piece are looked for once, however many texts hold it."""
    encoder, searched = library_encoder(default_vocabulary()), []
    words_of = encoder.words_of
    monkeypatch.setattr(encoder, "words_of", lambda text: searched.append(text) or words_of(text))
    text = prose(5, 200)
    ended = ended_encoder(default_vocabulary(), 2)
    assert list(ended.encode_all(pa.array([text] * 300))) == [ended(text)] * 300
    assert sum(map(len, searched)) < 2 * len(text)


def test_encoding_odd_documents(make_docs, odd_rows, library):
    found = {r["doc_id"]: r for r in encode_documents(make_docs(odd_rows), default_vocabulary()).collect()}
    for doc_id, text in odd_rows:
        assert ids_of(found[doc_id]["ids"]) == library.encode(text or "", add_special_tokens=False).ids
    assert encode_documents(make_docs([]), default_vocabulary()).count() == 0


@pytest.mark.parametrize("n", [0, 1, LANES, 3 * LANES + 7, 70_000])
def test_range_coder_round_trip(n):
    draw = np.random.default_rng(n)
    tokens = (draw.zipf(1.3, n) % 40_000).astype(np.uint32)
    coder = RangeCoder(*shares_of(dict(zip(*(x.tolist() for x in np.unique(tokens, return_counts=True)), strict=True))))
    assert coder.decode(n, *coder.encode(tokens)).tolist() == tokens.tolist()


def test_token_files_round_trip(spark, make_docs, odd_rows, scratch):
    encode = ended_encoder(default_vocabulary(), 2)
    write_token_files(make_docs(odd_rows), f"{scratch}/files", encode)
    found = read_token_files(spark, f"{scratch}/files").orderBy("start").collect()
    ordered = sorted(odd_rows, key=lambda r: (r[0] is not None, r[0] or 0, r[1] or ""))
    assert [r["doc_id"] for r in found] == [i for i, _ in ordered]
    assert [bytes(r["ids"]) for r in found] == [encode(t or "") for _, t in ordered]
    starts = np.cumsum([0] + [len(r["ids"]) // 4 for r in found])[:-1]
    assert [r["start"] for r in found] == starts.tolist()
    write_token_files(make_docs([]), f"{scratch}/none", encode)
    assert read_token_files(spark, f"{scratch}/none").count() == 0


def check_packing(pieces: list[tuple[int, int, int]], capacity: int) -> int:
    """Pieces as (sequence, offset, length) leave no gap and do not overlap; returns the sequences."""
    ends: dict[int, int] = {}
    for sequence, offset, length in sorted(pieces):
        assert ends.get(sequence, 0) == offset
        ends[sequence] = offset + length
    assert max(ends.values(), default=0) <= capacity
    return len(ends)


@pytest.mark.parametrize("seed", range(6))
def test_plan_uses_few_sequences(seed):
    draw = np.random.default_rng(seed)
    lengths = np.clip(draw.lognormal(6 + seed / 3, 1, 3000), 1, 4096).astype(int)
    counts = dict(zip(*(x.tolist() for x in np.unique(lengths, return_counts=True)), strict=True))
    keys, firsts, sequences, offsets = min((PackingPlan(counts, groups=g) for g in GROUPS), key=lambda p: p.sequences).arrays()
    pieces = []
    for length, count in counts.items():
        nth = np.arange(count)
        run = np.searchsorted(keys, (length << 48) + nth, "right") - 1
        pieces += zip((sequences[run] + nth - firsts[run]).tolist(), offsets[run].tolist(), [length] * count, strict=True)
    used = check_packing(pieces, 4096)
    # First fit, longest first, as a yardstick.
    rooms: list[int] = []
    for length in sorted(lengths.tolist(), reverse=True):
        at = next((i for i, r in enumerate(rooms) if r >= length), None)
        if at is None:
            rooms.append(4096 - length)
        else:
            rooms[at] -= length
    # Rounding into 60 sizes costs up to one part in 60 where hardly any piece is short.
    assert used <= (1 + 1 / 60) * len(rooms) + 1


def test_packing_odd_documents(make_docs, odd_rows):
    encode = ended_encoder(default_vocabulary(), 1)
    found = pack_documents(make_docs(odd_rows), encode).collect()
    check_packing([(r["sequence_id"], r["offset"], r["length"]) for r in found], 4096)
    whole = sorted((i is not None, i or 0, n // 4096, n, min(4096, len(e := encode(t or "")) // 4 - n), zlib.crc32(e[4 * n : 4 * n + 4 * 4096]))
                   for i, t in odd_rows for n in range(0, len(encode(t or "")) // 4, 4096))
    assert sorted((r[0] is not None, r[0] or 0, *r[1:5]) for r in found) == whole
    assert pack_documents(make_docs([]), encode).count() == 0


def test_reports_match_the_library(spark, data_dir, library):
    """Ids, digests and places of every document, as the tokenizers library gives them."""
    base = f"{data_dir}/sf0.001"
    docs = sorted((r["doc_id"], r["text"] or "") for r in spark.read.parquet(f"{base}/documents.parquet").collect())
    encoded, filed, start = {}, {}, 0
    for doc_id, text in docs:
        ids = library.encode(text, add_special_tokens=False).ids
        data, ended = np.array(ids, "<u4").tobytes(), np.array([*ids, 2], "<u4").tobytes()
        decoded = library.decode(ids, skip_special_tokens=False).encode()
        encoded[doc_id] = len(ids), hashlib.sha256(data).hexdigest(), hashlib.sha256(decoded).hexdigest()
        filed[doc_id] = start, len(ids) + 1, zlib.crc32(ended)
        start += len(ids) + 1
    assert {r["doc_id"]: (r["n_tokens"], r["ids_sha256"], r["decoded_sha256"]) for r in encoding_report(spark, base).collect()} == encoded
    assert {r["doc_id"]: (r["start"], r["n_tokens"], r["ids_crc32"]) for r in token_file_report(spark, base).collect()} == filed
