import os
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from lendsight.llm import packing
from lendsight.llm.common import stored

from .conftest import ODD


@pytest.fixture(scope="module")
def vocabulary(tokenizer_dir):
    with open(os.path.join(tokenizer_dir, "byte_bpe_50k.json"), encoding="utf-8") as f:
        return f.read()


def test_ids_match_the_tokenizers_library(vocabulary):
    exact, encode = Tokenizer.from_str(vocabulary), packing.byte_level_encoder(vocabulary)
    rng = random.Random(4)
    bits = ["the", " and", "'s", "'LL", "  ", "\n", "\t", "\r\n", "\x0b", "\x1c", "\x85", "\xa0", "é", "ß", "½", "²", "12", "³4", "«", "\xad", "…", "中文", "\U0001f600",
            "<|endoftext|>", "<|end", "|>", "a" * 40, "Ǆ", "ʰ", "​", "x́", "\x00", "\x7f", "ª", "_", "~!"]
    for _ in range(3000):
        text = "".join(rng.choices(bits, k=rng.randrange(12)))
        assert encode(text) == exact.encode(text, add_special_tokens=False).ids, repr(text)


@pytest.mark.parametrize("size", [8, 64])
def test_every_piece_has_its_own_place(odd_docs, vocabulary, size):
    docs = odd_docs.unionByName(odd_docs).unionByName(odd_docs)
    pieces = stored(packing.token_pieces(docs, vocabulary, size, keep_ids=True), "pieces")
    rows = packing.pack(pieces, size).collect()
    exact = Tokenizer.from_str(vocabulary)
    want = Counter()
    for i, t, _ in ODD:
        ids = exact.encode(t or "", add_special_tokens=False).ids + [2]
        cuts = [0, *range(len(ids) % size or size, len(ids), size), len(ids)]
        for n, (a, b) in enumerate(zip(cuts, cuts[1:])):
            want[i, n, a, b - a, zlib.crc32(np.array(ids[a:b], "<u4").tobytes()), tuple(ids[a:b])] += 3
    assert Counter((r.id, r.piece, r.start, r.length, r.crc32, tuple(r.ids)) for r in rows) == want
    filled = defaultdict(list)
    for r in rows:
        filled[r.sequence_id].append((r.offset, r.length))
    for spans in filled.values():
        at = 0
        for offset, length in sorted(spans):
            assert offset == at
            at += length
        assert at <= size


def test_plans_use_every_piece_in_few_sequences():
    rng = random.Random(6)
    for n in (0, 1, 50, 200_000):
        counts = Counter(min(1024, int(rng.lognormvariate(5.5, 1)) + 1) for _ in range(n))
        plan = packing.plan_sequences(counts)
        used = Counter()
        for times, fill in plan:
            assert sum(length * k for length, k in fill.items()) <= 1024
            for length, k in fill.items():
                used[length] += times * k
        assert used == counts
        tokens = sum(length * k for length, k in counts.items())
        assert sum(times for times, _ in plan) <= 1.01 * tokens / 1024 + 3
    assert len(plan) < 20_000


def test_scarce_lengths_do_not_stop_the_planning():
    for counts, most in (({600: 1_000_000, 1: 5}, 1_000_000), ({600: 1_000_000, 400: 1_000_000, 24: 1_000_000, 1: 5}, 1_000_010),
                         ({1: 3_000_000, 7: 2}, 2_940), ({500: 999_999, 3: 20, 2: 9}, 500_000)):
        plan = packing.plan_sequences(counts)
        used = Counter()
        for times, fill in plan:
            assert times > 0 and sum(length * k for length, k in fill.items()) <= 1024
            used.update({length: times * k for length, k in fill.items()})
        assert used == counts and len(plan) < 1_000
        assert sum(times for times, _ in plan) <= most


def _fewest(pieces, size):
    """The true optimum for a few pieces: for each set of them, the fewest sequences and the least room used in the last."""
    best = [(0, size)] + [None] * (2 ** len(pieces) - 1)
    for chosen in range(1, len(best)):
        ways = []
        for i, length in enumerate(pieces):
            if chosen >> i & 1:
                n, used = best[chosen ^ 1 << i]
                ways.append((n, used + length) if used + length <= size else (n + 1, length))
        best[chosen] = min(ways)
    return best[-1][0]


def test_plans_are_close_to_the_optimum():
    rng = random.Random(8)
    for _ in range(5):
        pieces = [rng.randrange(60, 700) for _ in range(rng.randrange(1, 10))]
        fewest = _fewest(pieces, 1024)
        assert sum(times for times, _ in packing.plan_sequences(Counter(pieces))) <= fewest + 1
        many = {length: 5_000 * n for length, n in Counter(pieces).items()}
        assert sum(times for times, _ in packing.plan_sequences(many)) <= 5_000 * fewest * 1.005 + 5, pieces


def test_lengths_that_only_fit_in_certain_mixtures():
    # 50,000 x 510+257+257, 25,000 x 510+510 and 50,000 x 400+400+130
    plan = packing.plan_sequences({510: 100_000, 400: 100_000, 257: 100_000, 130: 50_000})
    assert sum(times for times, _ in plan) <= 125_010


def test_empty_table(odd_docs, vocabulary):
    assert packing.pack(stored(packing.token_pieces(odd_docs.limit(0), vocabulary), "pieces")).count() == 0


def test_very_long_white_space(vocabulary):
    encode = packing.byte_level_encoder(vocabulary)
    short, long = (len(encode("a" + " " * n + "b")) for n in (9_000, 2_000_000))
    assert 0 < short < long
