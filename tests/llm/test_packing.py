"""Packing against the tokenizer itself and the bounds of best fit."""

import os
import zlib

import numpy as np
import pyarrow as pa
import pytest

from piiveil.llm import packing
from piiveil.llm.packing import best_fit_decreasing, pack_pieces, tokenized_pieces
from piiveil.llm.text_spans import text_slices

TOKENIZER = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "word_bpe_49k.json")
SCHEMA = "doc_id long, text string, offset string"


@pytest.mark.skipif(not os.path.exists(TOKENIZER), reason="TOKENIZER_DIR is not set")
def test_pieces_hold_the_tokenizers_ids(spark):
    from tokenizers import Tokenizer
    texts = ["Hello, WORLD it's  fine\n\n'll we\t10,000.5  x y \x0b\x0c\x1c\x85 é ́a",
             None, "", "a " * 300, "<|endoftext|> and<|startoftext|>x Über ÉÀ ß", "Hello, WORLD it's  fine", "\n", "new\0word \0 \0\0"]
    found = pack_pieces(tokenized_pieces(
        spark.createDataFrame([(i, t, "") for i, t in enumerate(texts)], SCHEMA), TOKENIZER, 64), 64).collect()
    tokenizer = Tokenizer.from_file(TOKENIZER)
    for i, text in enumerate(texts):
        pieces = sorted((r for r in found if r.doc_id == i), key=lambda r: r.piece)
        ids = np.frombuffer(b"".join(bytes(r.ids) for r in pieces), "<u4").tolist()
        assert ids == tokenizer.encode(text or "", add_special_tokens=False).ids + [1]
        assert [r.start for r in pieces] == [64 * k for k in range(len(pieces))]
        assert all(r.length == 64 for r in pieces[:-1]) and sum(r.length for r in pieces) == len(ids)
    by_sequence = {}
    for r in found:
        by_sequence.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for places in by_sequence.values():
        places.sort()
        assert [a for a, _ in places] == [sum(n for _, n in places[:k]) for k in range(len(places))]
        assert sum(n for _, n in places) <= 64


@pytest.mark.skipif(not os.path.exists(TOKENIZER), reason="TOKENIZER_DIR is not set")
def test_known_words_are_not_tokenized_again(monkeypatch):
    # Made-up words, more than one text ever holds.
    column = pa.array([" ".join(f"{k:x}" for k in range(i, i + 5000)) for i in range(0, 250_000, 5000)])
    reader, asked = packing._Words(TOKENIZER), []
    encode = reader._encode
    monkeypatch.setattr(packing, "_words", lambda path: reader)
    monkeypatch.setattr(reader, "_encode", lambda words: asked.append(len(words)) or encode(words))

    def read():
        asked.clear()
        return [packing._token_ids(texts, TOKENIZER) for texts in text_slices(column)], sum(asked)

    (first, all_words), (second, again) = read(), read()
    assert all_words == 250_000 and again < all_words / 4
    assert all(np.array_equal(a, b) for x, y in zip(first, second) for a, b in zip(x, y))


@pytest.mark.skipif(not os.path.exists(TOKENIZER), reason="TOKENIZER_DIR is not set")
def test_full_word_memory_starts_anew(monkeypatch):
    monkeypatch.setattr(packing, "REMEMBERED_IDS", 64)
    monkeypatch.setattr(packing, "WORD_SLOTS", 16)
    reader = packing._Words(TOKENIZER)
    monkeypatch.setattr(packing, "_words", lambda path: reader)
    texts = ["one two three", "four, five's *six* a|b (seven)$8 <|endoftext|>* x_y~", "one two " * 9, " ".join(map(str, range(90))), "", "one two six"]
    for text in texts * 2:
        ids, sizes = packing._token_ids(next(text_slices(pa.array([text]))), TOKENIZER)
        assert ids.tolist() == reader.tokenizer.encode(text, add_special_tokens=False).ids and sizes.tolist() == [len(ids)]


def test_best_fit_matches_a_plain_search():
    rng = np.random.default_rng(0)
    lengths = rng.integers(1, 101, 3000)
    sequence, offset = best_fit_decreasing(lengths, 100)
    rooms, expected = [], 0
    for length in sorted(lengths.tolist(), reverse=True):
        fits = [r for r in rooms if r >= length]
        if fits:
            rooms.remove(min(fits))
            rooms.append(min(fits) - length)
        else:
            rooms.append(100 - length)
            expected += 1
    assert len(set(sequence.tolist())) == expected
    assert (np.bincount(sequence, lengths) <= 100).all()


def test_empty_table(spark):
    assert pack_pieces(spark.createDataFrame([], "doc_id long, length long")).count() == 0
