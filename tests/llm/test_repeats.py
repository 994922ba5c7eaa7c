import random

from lendsight.llm import repeats

from .conftest import ODD


def _sentence(rng, n):
    return " ".join("".join(rng.choices("abcdefgh", k=5)) for _ in range(n)) + rng.choice([". ", "! ", ".\n", "\n"])


def test_later_copies_of_passages_go(spark):
    # Made-up sentences of random words.
    rng = random.Random(9)
    passages = ["".join(_sentence(rng, n) for n in sizes) for sizes in ([12, 20, 25], [60], [10] * 6, [52, 3], [40, 5, 5, 5])]
    own = [[_sentence(rng, rng.randrange(3, 30)) for _ in range(6)] for _ in range(40)]
    rows, want = [], {}
    for i, sentences in enumerate(own):
        mark = passages[i % 5]
        rows.append((i, "".join(sentences[:3]) + mark + "".join(sentences[3:])))
        want[i] = "".join(sentences) if i >= 5 else rows[-1][1]
    rows.append((99, passages[0] + own[0][0] * 2 + passages[2]))
    want[99] = own[0][0] * 2
    got = {r.doc_id: r.text for r in repeats.cut_repeats(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got == want


def test_runs_are_the_shortest_from_and_up_to_each_sentence():
    rng = random.Random(10)
    for _ in range(500):
        sizes = [rng.choice([0, 1, 3, 5, 10, 24, 25, 40, 60]) for _ in range(rng.randrange(12))]
        text = "".join(" ".join(["w"] * n) + ". " if n else ". " for n in sizes)
        sizes = [max(n, 1) for n in sizes]
        enough = {(a, b) for b in range(len(sizes) + 1) for a in range(b - 1) if sum(sizes[a:b]) >= 25}
        want = [(a, b - a) for a, b in enough if (a + 1, b) not in enough or (a, b - 1) not in enough]
        want += [(i, 1) for i, n in enumerate(sizes) if n >= 50]
        assert sorted((first, n) for _, first, n in repeats.runs(text)) == sorted(want)


def test_repeats_within_a_document_and_short_ones(spark):
    long = " ".join(f"word{i}" for i in range(30)) + ". And more words. "
    rows = [(1, long + "Between. " + long), (2, "Short line. Short line. " * 3), (3, "Short line. Short line. ")]
    got = {r.doc_id: (r.text, r.cut_sentences) for r in repeats.cut_repeats(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got == {1: (long + "Between. ", 2), 2: (rows[1][1], 0), 3: (rows[2][1], 0)}


def test_odd_rows(odd_docs):
    out = repeats.cut_repeats(odd_docs)
    assert out.columns == [*odd_docs.columns, "cut_sentences"]
    assert sorted(map(str, out.drop("cut_sentences").collect())) == sorted(map(str, odd_docs.collect()))
    assert len(ODD) == out.count() and repeats.cut_repeats(odd_docs.limit(0)).count() == 0
