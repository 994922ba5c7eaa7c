import hashlib
import random
import re

import pytest

from lendsight.llm.conversation_trie import prefix_trie

COLUMNS = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]


def brute_force(rows, ids):
    convs = {c: [] for c in ids}
    for c, turn, role, text, *_ in rows:
        if c is not None:
            convs.setdefault(c, []).append((turn is not None, turn or 0, role or "", text or ""))
    paths = {c: tuple(t[2:] for t in sorted(ts)) for c, ts in convs.items()}
    members = {}
    for c, p in paths.items():
        for d in range(len(p) + 1):
            members.setdefault(p[:d], []).append(c)
    out = []
    for p, some in members.items():
        below = [q for q in members if q[:len(p)] == p]
        ends = ",".join(map(str, sorted(c for c in some if paths[c] == p)))
        out.append((min(some), len(p), min(members[p[:-1]]) if p else None, len(some), sum(len(q) == len(p) + 1 for q in below),
                    sum(not any(r[:len(q)] == q and len(r) > len(q) for r in below) for q in below),
                    sum((len(members[q]) - 1) * len(re.findall(r"[^\x20\x09-\x0D]+", q[-1][1])) for q in below if q),
                    hashlib.sha256(ends.encode()).hexdigest()))
    return sorted(out, key=lambda r: (r[1], r[0]))


def made_up():
    # Made-up chats over few turns, so that many begin alike, with nulls, a long one and a repeated row.
    rng = random.Random(6)
    said = [("user", "hi there"), ("assistant", "hello  you \n two"), (None, None), ("user", "")]
    rows = [(c, t or None, *rng.choice(said[:2 + (t > 2)]), "x") for c in range(0, 240, 3) for t in range(rng.randrange(7))]
    rows += [(c, t, *said[t % 2], "x") for c in (5000, 5001, 9999) for t in range(40 + c % 2)]
    return rows + [rows[0], rows[0], (None, 1, "user", "no id", "x")]


@pytest.mark.parametrize("span", [64, 2])
def test_same_as_plain_search(spark, span):
    rows, ids = made_up(), [*range(0, 240, 3), 7, 8]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, node string")
    found = prefix_trie(turns, spark.createDataFrame([(i,) for i in [*ids, None]], "conv_id long"), span=span)
    assert found.columns == COLUMNS
    assert sorted(map(tuple, found.collect()), key=lambda r: (r[1], r[0])) == brute_force(rows, ids)


def test_empty_table(spark):
    turns = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    assert prefix_trie(turns).count() == 0
    ids = spark.createDataFrame([(3,), (4,)], "conv_id long")
    assert [tuple(r)[:7] for r in prefix_trie(turns, ids).collect()] == [(3, 0, None, 2, 0, 1, 0)]
