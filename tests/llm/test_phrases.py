import random
import re
from collections import Counter

import numpy as np
import pytest

from lendsight.llm import phrases


def brute_force(rows, longest, least, top):
    """All counts by plain loops."""
    f, n = Counter(), Counter()
    for lang, text in rows:
        lang = lang or "und"
        low = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", low):
            words = re.findall(r"[^\x20\x09]+", piece)
            n[lang] += len(words)
            for k in range(1, longest + 1):
                f.update((lang, *words[i:i + k]) for i in range(len(words) - k + 1))
    found = {p: a for p, a in f.items() if a >= least and len(p) > 2}
    out = {}
    for (lang, *p), a in found.items():
        if any(b >= a and len(q) > len(p) + 1 and q[0] == lang
               and any(list(q[i:i + len(p)]) == p for i in range(1, len(q) - len(p) + 1)) for q, b in found.items()):
            continue
        cuts = []
        for k in range(1, len(p)):
            l, r = f[(lang, *p[:k])], f[(lang, *p[k:])]
            cuts.append((1000 * a * n[lang] // (l * r), k, l, r))
        score, _, l, r = min(cuts)
        out.setdefault(lang, []).append((-score, -a, " ".join(p).encode(), l, r))
    return [(lang, rank, p.decode(), -a, l, r, n[lang], -s)
            for lang, some in out.items() for rank, (s, a, p, l, r) in enumerate(sorted(some)[:top], 1)]


@pytest.fixture(scope="module")
def rows():
    # Made-up texts over few words, with odd spaces, marks, nulls and a repeated row.
    rng = random.Random(3)
    words = [*"ABCDefgh", "é", "x y", "\U0001f600", "new york", "a b c d e f"]
    texts = [("en" if i % 3 else None if i % 2 else "de",
              "".join(rng.choice(words) + rng.choice([" ", " ", "  ", "\t", ", ", ".\n", " \r"]) for _ in range(rng.randrange(60)))) for i in range(300)]
    return texts + [("en", None), (None, ""), ("fr", " .. "), texts[1], texts[1], ("en", "g h " * 3000)]


@pytest.mark.parametrize("limit, top", [(1_000_000, 1000), (60, 5)])
def test_same_as_plain_counting(spark, rows, limit, top):
    docs = spark.createDataFrame([(*r, 1, "x") for r in rows], "lang string, text string, f int, phrase string")
    found = phrases.collocations(docs, least=8, top=top, limit=limit)
    assert found.columns == ["lang", "rank", "phrase", "a", "l", "r", "n", "score"]
    want = brute_force(rows, 5, 8, top)
    assert len(want) > 10 and sorted(map(tuple, found.collect())) == sorted(want)


def test_products_beyond_64_bits(spark):
    frequent = spark.createDataFrame([([1], 3 * 10**12), ([2], 2 * 10**12 + 1), ([1, 2], 10**12 + 7)], "phrase array<bigint>, f bigint")
    words = spark.createDataFrame([(1, "en", "a"), (2, "en", "b")], "code bigint, lang string, word string")
    totals = spark.createDataFrame([("en", 10**14 + 3)], "lang string, n bigint")
    row = phrases._ranked(frequent, words, totals, 10).first()
    assert row.score == 1000 * (10**12 + 7) * (10**14 + 3) // (3 * 10**12 * (2 * 10**12 + 1))


def test_empty_table(spark):
    assert phrases.collocations(spark.createDataFrame([], "lang string, text string")).count() == 0


def test_trie_finds_exactly_its_phrases():
    rng = np.random.default_rng(5)
    known = np.unique((rng.zipf(1.3, (3000, 3)) % 500) * 7919 - 10**6, axis=0)
    trie = phrases.build_trie(known)
    words = np.concatenate((known[::3].ravel(), rng.choice(known.ravel(), 5000), [0, 12345]))
    at, state = phrases.find_phrases(words, trie, 3)
    held = set(map(tuple, known.tolist()))
    assert at.tolist() == [i for i in range(words.size - 2) if tuple(words[i:i + 3].tolist()) in held]
    assert len(set(state.tolist())) == len({tuple(words[i:i + 3].tolist()) for i in at})
    assert phrases.spell(trie, state, 3).tolist() == [words[i:i + 3].tolist() for i in at]
