import os
import random
from collections import Counter

import pytest
from sentencepiece import SentencePieceProcessor

from lendsight.llm import piece_tokens

from .conftest import ODD


@pytest.fixture(scope="module")
def model(tokenizer_dir):
    with open(os.path.join(tokenizer_dir, "piece_bpe_32k.model"), "rb") as f:
        return f.read()


def test_merges_match_the_library(model):
    lib, enc = SentencePieceProcessor(model_proto=model), piece_tokens.PieceEncoder(model)
    rng = random.Random(8)
    bits = ["the", "ing", "tion", " ", "  ", "\n", "\t", "é", "ö", "中", "\U0001f600", "▁", "<s>", "<0x41>", "<unk>", "a", "b", "1", "2000", ".", "''", "\xa0", "ﬁ", "\x00", "﻿", "​", "İ"]
    texts = ["".join(rng.choices(bits, k=rng.randrange(40))) for _ in range(4000)] + ["a" * 30_000, " " * 5_000, "ab" * 9_000]
    assert enc.encode(texts) == lib.encode(texts)
    for t in texts:  # the merges themselves, without the library's corrections
        words = piece_tokens._WORDS.findall(lib.normalize(t))
        assert [i for w in words for i in enc.merge(w)] == lib.encode(t), repr(t)


def test_forgetting_changes_nothing(model, monkeypatch):
    monkeypatch.setattr(piece_tokens, "REMEMBERED", 3)
    enc = piece_tokens.PieceEncoder(model)
    texts = ["one two three four five", "six seven eight", "one two"]
    assert [enc.encode([t])[0] for t in texts] == enc.library.encode(texts)


def test_documents(odd_docs, model):
    lib = SentencePieceProcessor(model_proto=model)
    rows = piece_tokens.encode_documents(odd_docs, model, ("ids", "text", "n_tokens")).collect()
    want = Counter((i, tuple(lib.encode(t or "")), lib.decode(lib.encode(t or ""))) for i, t, _ in ODD)
    assert Counter((r.id, tuple(r.ids), r.text) for r in rows) == want and all(r.n_tokens == len(r.ids) for r in rows)
    assert piece_tokens.encode_documents(odd_docs.limit(0), model).count() == 0
