import hashlib
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
import xxhash

from lendsight.llm import components, exact_dedup, simhash
from lendsight.llm.common import drop_rejected

from .conftest import ODD


def _bare(text):
    return re.sub(r"[\x20\x09-\x0D]", "", text or "")


@pytest.mark.parametrize("limit", [300_000, 0])
def test_exact_groups_match_a_dictionary(odd_docs, limit):
    got = exact_dedup.exact_duplicates(odd_docs, prefix=2, hash_all=True, limit=limit).collect()
    groups = defaultdict(list)
    for i, t, _ in ODD:
        groups[hashlib.sha256(_bare(t).encode()).hexdigest()].append((-len(t or ""), i is None, i or 0, i))
    want = Counter()
    for i, t, _ in ODD:
        h = hashlib.sha256(_bare(t).encode()).hexdigest()
        want[i, h, min(groups[h])[3], len(groups[h])] += 1
    assert Counter((r.id, r.sha256, r.keep_id, r.group_size) for r in got) == want
    assert Counter(r.sha256 for r in got if r.kept) == Counter(list(groups))


def test_exact_dedup_keeps_columns_and_one_row_for_each_text(odd_docs):
    out = exact_dedup.drop_exact_duplicates(odd_docs)
    assert out.columns == odd_docs.columns
    assert sorted(_bare(r.text) for r in out.collect()) == sorted({_bare(t) for _, t, _ in ODD})


def test_empty_tables(odd_docs):
    none = odd_docs.limit(0)
    assert exact_dedup.drop_exact_duplicates(none).count() == 0
    assert simhash.drop_near_duplicates(none).count() == 0


def _plain_fingerprint(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    runs = [" ".join(words[i:i + 4]) for i in range(max(len(words) - 3, 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(r.encode(), 42) for r in runs]
    return sum(1 << b for b in range(64) if sum(h >> b & 1 for h in hashes) * 2 > len(hashes)) if hashes else 0


def test_fingerprints_match_a_plain_version():
    for _, t, _ in ODD:
        assert simhash.fingerprint(t or "") == _plain_fingerprint(t)


def _roots(nodes, links):
    root = {n: n for n in nodes}

    def find(x):
        while root[x] != x:
            x = root[x]
        return x

    for a, b in links:
        a, b = find(a), find(b)
        root[max(a, b)] = min(a, b)
    return {n: find(n) for n in nodes}


@pytest.mark.parametrize("limit", [1 << 22, 6])
def test_links_connect_what_all_pairs_connect(spark, limit):
    rng = random.Random(5)
    values = {rng.getrandbits(64) for _ in range(150)}
    for _ in range(400):  # chains and a dense cluster
        x = rng.choice(sorted(values)[:40])
        for _ in range(rng.randrange(1, 6)):
            x ^= 1 << rng.randrange(64)
        values.add(x)
    values = sorted(values)
    signed = np.array(values, np.uint64).view(np.int64).tolist()
    links = simhash.linked_fingerprints(spark.createDataFrame([(v,) for v in signed], "fp long"), 4, limit).collect()
    back = dict(zip(signed, values))
    pairs = [(back[r.a], back[r.b]) for r in links]
    assert all((a ^ b).bit_count() <= 4 for a, b in pairs)
    every = [(a, b) for i, a in enumerate(values) for b in values[:i] if (a ^ b).bit_count() <= 4]
    assert len(every) > 100 and _roots(values, pairs) == _roots(values, every)


def test_components_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 160)] + [(7, 7), (None, 3), (200, 201), (201, 200)]
    got = {r.node: r.root for r in components.connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {**dict.fromkeys(range(41), 0), **dict.fromkeys(range(100, 160), 100), 200: 200, 201: 200}


def test_near_duplicates_of_odd_rows(odd_docs):
    rows = simhash.near_duplicates(odd_docs).collect()
    assert len(rows) == len(ODD)
    prints = {_plain_fingerprint(t) for _, t, _ in ODD}
    root = _roots(prints, [(a, b) for a in prints for b in prints if (a ^ b).bit_count() <= 4])
    least = {}
    for i, t, _ in ODD:
        r = root[_plain_fingerprint(t)]
        least[r] = min([x for x in (least.get(r), i) if x is not None], default=None)
    want = Counter((i, _plain_fingerprint(t), least[root[_plain_fingerprint(t)]]) for i, t, _ in ODD)
    assert Counter((r.id, r.fingerprint % 2**64, r.component_id) for r in rows) == want
    assert sum(r.kept for r in rows) == len(least)


def test_identical_rows_leave_one(spark, odd_docs):
    decisions = exact_dedup.exact_duplicates(odd_docs)
    assert drop_rejected(odd_docs, decisions).where("text = 'no id'").count() == 1
