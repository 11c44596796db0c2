"""The compiled encoder gives the ids of the tokenizers library on ordinary and odd texts."""

import random
import time

import numpy as np
import pytest
from tokenizers import Tokenizer

from cellstream.llm.bpe import vocabulary_path
from cellstream.llm.fast_bpe import FastEncoder

ODD = ["", " ", "a", "'s", "'story don't we'll", "!'s", "É é İstanbul ǅ", "a\x1cb \x1d c\x85d\xa0e", "12 3a4½²", "x" * 3000,
       "tab\tnew\r\nline", "<|endoftext|> and <|startoftext|>", "a<|b", "漢字 кириллица ß", "é", "\x00\x01 \x7f", "«quoted»…", "_a_b_"]


@pytest.fixture(scope="module")
def encoders():
    return FastEncoder(vocabulary_path()), Tokenizer.from_file(vocabulary_path())


def assert_equal(encoders, texts):
    fast, library = encoders
    for text, data in zip(texts, fast.encode(texts)):
        assert np.frombuffer(data, "<u4").tolist() == library.encode(text, add_special_tokens=False).ids, repr(text)


def test_odd_texts(encoders):
    assert_equal(encoders, ODD)
    assert encoders[0].encode([None]) == [b""]


def test_random_texts(encoders):
    rng = random.Random(5)
    letters = [chr(c) for c in range(0x250)] + list(" \n'''stremdlve" * 20)
    assert_equal(encoders, ["".join(rng.choices(letters, k=rng.randint(1, 80))) for _ in range(3000)])


def test_words_have_the_ids_of_the_exact_encoder(encoders):
    rng = random.Random(6)
    letters = [c for c in map(chr, range(0x250)) if c not in " \t\n\v\f\r"] + list("'stremdlve" * 20) + list("漢к\u0301")
    words = list({"".join(rng.choices(letters, k=rng.randint(1, 12))) for _ in range(3000)} | {"a<|endoftext|>b", "next,", "\x00"})
    for some in (words, [w for w in words if w.isascii() and w.isprintable()], []):
        ids, sizes = encoders[0].encode_words(some)
        exact = encoders[0].exact.vocabulary.encode_words(some) if some else []
        assert sizes.tolist() == [len(e) // 4 for e in exact] and ids.astype("<u4").tobytes() == b"".join(exact)


def test_an_unbroken_run_of_letters_is_fast(encoders):
    began = time.process_time()
    encoders[0].encode(["".join(random.Random(1).choices("abcdefghij", k=100_000))])
    assert time.process_time() - began < 20
