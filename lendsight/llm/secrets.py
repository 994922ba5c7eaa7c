"""Secrets in texts, found through an index of three-letter sequences.

Each rule is a regular expression. The strings that any match must contain give the trigrams to
look for; a text is only searched for a rule if the index says that it has them all. Rules
without such strings are tried on every text. All of it runs as SQL functions.
"""

from __future__ import annotations

from itertools import product
from re import _constants as op
from re import _parser
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lendsight.llm.common import broadcast_if_small, stored, text_key, text_or_empty
from lendsight.llm.spans import matches, none


class Rule(NamedTuple):
    """``pattern``: read alike by Java and Python. ``part`` of a match must have ``least`` characters."""
    pattern: str
    least: int = 1
    part: int = 0


RULES = {
    "assign": Rule(r"""(?i:(password|passwd|secret|token|api_?key))["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""", 6, 2),
    "access": Rule(r"AKIA[A-Z0-9]+", 20),
    "hex": Rule(r"(?<![0-9a-f])[0-9a-f]{24,}+"),
    "github": Rule(r"gh[opsu]_[A-Za-z0-9]{36}"),
    "slack": Rule(r"xox[abprs]-[A-Za-z0-9-]{20,}"),
    "google": Rule(r"AIza[A-Za-z0-9_-]{35}"),
    "stripe": Rule(r"[rs]k_live_[A-Za-z0-9]{16,}"),
    "private_key": Rule(r"-----BEGIN (?:[A-Z]+ )?PRIVATE KEY-----"),
    "web_token": Rule(r"eyJ[A-Za-z0-9_-]{10,}\.eyJ[A-Za-z0-9_-]{10,}\.[A-Za-z0-9_-]+"),
}


def _literal_runs(items) -> tuple[set[str] | None, list[set[str]]]:
    """Of part of a parsed pattern: its strings if it has no other forms, and sets of which each match has one string."""
    run, runs, whole = {""}, [], True
    for kind, arg in items:
        strings, inner = None, []
        if kind is op.LITERAL:
            strings = {chr(arg).lower()}
        elif kind is op.SUBPATTERN:
            strings, inner = _literal_runs(arg[3])
        elif kind is op.BRANCH:
            each = [_literal_runs(branch)[0] for branch in arg[1]]
            strings = None if None in each else set().union(*each)
        elif kind in (op.MAX_REPEAT, op.POSSESSIVE_REPEAT, op.MIN_REPEAT):
            some, found = _literal_runs(arg[2])
            if arg[:2] == (0, 1) and some is not None:
                strings = some | {""}
            elif arg[0] > 0:
                inner = found + [some or {""}]
        elif kind in (op.AT, op.ASSERT, op.ASSERT_NOT):
            continue
        if strings is None:
            runs += [run, *inner]
            run, whole = {""}, False
        else:
            run = {a + b for a, b in product(run, strings)}
    return (run if whole else None), [*runs, run]


def trigram_query(pattern: str) -> list[set[str]]:
    """Sets of lower-case trigrams, of which any match has all those of one set; empty if nothing is certain."""
    runs = _literal_runs(_parser.parse(pattern))[1]
    best = max(runs, key=lambda run: min(map(len, run)))
    if min(map(len, best)) < 3:
        return []
    return [{s[i:i + 3] for i in range(len(s) - 2)} for s in sorted(best)]


def postings(docs: DataFrame, trigrams: list[str]) -> DataFrame:
    """The inverted index for the given trigrams: ``trigram``, ``id``, ``text_key``. ``docs`` has ``id`` and ``text``."""
    folded = docs.select("id", text_key("text").alias("text_key"), F.lower("text").alias("text"))
    has = F.array_compact(F.array(*(F.when(F.col("text").contains(t), t) for t in trigrams)))
    return folded.select("id", "text_key", F.explode(has).alias("trigram"))


def candidates(docs: DataFrame, rules: dict[str, Rule]) -> DataFrame:
    """For each text that the index can't rule out: ``id``, ``text_key`` and the names of the ``rules`` to try."""
    terms = [(name, i, t, 1 << n, (1 << len(query)) - 1) for name, r in rules.items()
             for i, query in enumerate(trigram_query(r.pattern)) for n, t in enumerate(sorted(query))]
    wanted = docs.sparkSession.createDataFrame(terms, "rule string, option int, trigram string, bit long, all long")
    found = postings(docs, sorted({t[2] for t in terms})).join(F.broadcast(wanted), "trigram")
    found = found.groupBy("id", "text_key", "rule", "option").agg(F.bit_or("bit").alias("has"), F.first("all").alias("all"))
    return found.where("has = all").groupBy("id", "text_key").agg(F.collect_set("rule").alias("rules"))


def _spans(text: Column, name: str, rule: Rule) -> Column:
    found = F.filter(matches(text, rule.pattern, rule.part), lambda s: F.char_length(s["part"]) >= rule.least)
    return F.transform(found, lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"), s["value"].alias("value")))


def find_secrets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", rules: dict[str, Rule] = RULES) -> DataFrame:
    """One row per input row: ``id``, ``text_key`` and for each rule an array of spans, named after it.

    Matches are the leftmost ones that don't overlap, for each rule by itself; those that are too
    short are dropped without another try. Null texts count as empty.
    """
    rows = docs.select(F.col(f"`{id_col}`").alias("id"), text_or_empty(f"`{text_col}`").alias("text"))
    indexed = {k: r for k, r in rules.items() if trigram_query(r.pattern)}
    tried = stored(candidates(rows, indexed), "secret_candidates").withColumnsRenamed({"id": "of_id", "text_key": "of_key"})
    out = rows.join(broadcast_if_small(tried), F.col("id").eqNullSafe(F.col("of_id")) & (text_key("text") == F.col("of_key")), "left")
    empty = F.transform(none(), lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"), s["value"].alias("value")))
    text = F.col("text")
    spans = {k: F.when(F.array_contains("rules", k) if k in indexed else text.rlike(r.pattern), _spans(text, k, r)).otherwise(empty).alias(k)
             for k, r in rules.items()}
    return out.select("id", text_key("text").alias("text_key"), *spans.values())


def by_start(rules: list[str]) -> Column:
    """The spans of several rules in one array of ``start``, ``order``, ``end`` and ``kind``, by start and then by rule as listed."""
    def named(order: int, kind: str) -> Column:
        return F.transform(kind, lambda s: F.struct(s["start"].alias("start"), F.lit(order).alias("order"), s["end"].alias("end"), F.lit(kind).alias("kind")))
    return F.array_sort(F.concat(*(named(i, k) for i, k in enumerate(rules))))
