"""Texts cut into pieces and encoded together, against the tokenizers library."""

from __future__ import annotations

import random

import numpy as np
from tokenizers import Tokenizer

from barsmith.llm import bpe, token_files
from barsmith.llm.jobs import vocabulary_path
from barsmith.llm.pieces import PieceEncoder

# Parts of random texts, made up for the test.
PARTS = ["a b", "word", "Ünï", "漢字", "12", "x9", "'s", "don't", ".", ",", "...", ")", " ", "  ", "\n", "\n\n", "\r\n", "\t", "\0", "\x85", "　", "🙂", "<|endoftext|>"]


def test_new_pieces_of_all_texts_are_encoded_together_and_once():
    calls = []

    def encode(words: list[str]) -> list[bytes]:
        calls.append(words)
        return [word.encode("utf-32-le") for word in words]

    encoder, texts = PieceEncoder(encode, {}), ["one two, one", "two. one two", "", "three"]
    assert encoder(texts) == [text.encode("utf-32-le") for text in texts]
    assert len(calls) <= 2 and sorted(sum(calls, [])) == sorted(["one", " two", ",", " one", "two", ".", "three"])
    calls.clear()
    encoder(texts)
    assert not sum(calls, [])


def test_random_texts_equal_the_library():
    rng, library = random.Random(4), Tokenizer.from_file(vocabulary_path())
    texts = ["".join(rng.choices(PARTS, k=rng.randrange(25))) for _ in range(3000)]
    expected = [encoded.ids for encoded in library.encode_batch(texts, add_special_tokens=False)]
    ids = [np.array(own, "<u4").tobytes() for own in expected]
    with open(vocabulary_path(), encoding="utf-8") as file:
        definition = file.read()
    codec = bpe.BpeCodec(definition)
    assert codec.encode(texts) == ids and token_files._encoder(definition)(texts) == ids
    assert codec.decode(ids) == [library.decode(own, skip_special_tokens=False) for own in expected]
