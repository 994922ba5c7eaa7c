"""Personal data in texts: known formats, and more found from the words around them.

Formats that are certain (an e-mail address, a card number with a right check digit) seed the
search. The words around seeds are patterns; looser candidates, such as a phone number without
a country code, count as personal data where trusted patterns surround them. Patterns and
candidates are scored in turn, each from the other; of candidates that overlap, the best scored one
counts. All of it runs as SQL functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lendsight.llm.common import BROADCAST_ROWS, stored, text_key, text_or_empty
from lendsight.llm.spans import matches, none, replace_matches, replace_spans, written

KINDS = ("email", "ip", "card", "phone")

#: Certain formats. A look-behind lets a search skip the rest of a run of characters that has failed from its start.
PATTERNS = {
    "email": r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[ -]?[0-9])++",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}

#: What must occur in a text for a format to match at all.
NEEDS = {"email": "@", "ip": r"[0-9]\.[0-9]", "card": r"[0-9](?:[ -]?[0-9]){15}", "phone": r"\+[0-9]"}

#: Looser candidates that need trusted words around them: an address without a dot, an IPv6 address,
#: a card number of unusual length or with a wrong digit, a phone number without a plus sign, maybe with 00 in its place.
CANDIDATES = {
    "email": r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++",
    "ip": r"(?<![0-9A-Za-z:])[0-9a-fA-F]{1,4}(?::{1,2}[0-9a-fA-F]{1,4}){3,7}(?![0-9A-Za-z:])",
    "card": r"(?<![0-9A-Za-z])[0-9](?:[ -]?[0-9]){12,18}(?![0-9A-Za-z])",
    "phone": r"(?<![0-9A-Za-z.+-])(?:00[ -]?[1-9][0-9]{0,2}[ -]?)?\(?[0-9]{2,4}\)?[ -]?[0-9]{3,4}[ -][0-9]{3,4}(?![0-9A-Za-z-])",
}

#: What every looser candidate contains; quicker to search for than the candidate itself.
CANDIDATE_NEEDS = {"email": "@", "ip": ":[0-9a-fA-F]{1,4}:", "card": "[0-9](?:[ -]?[0-9]){12}", "phone": "[0-9][ -][0-9]{3}"}


def valid(kind: str, value: Column) -> Column:
    """Whether a match of a certain format holds up: card check digits, numbers of digits, address parts."""
    digits = F.regexp_replace(value, "[^0-9]", "")
    if kind == "ip":
        part = "0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"
        return value.rlike(rf"^{part}(?:\.{part}){{3}}$")
    if kind == "card":
        return F.when(F.char_length(digits).between(16, 19), F.call_function("luhn_check", digits)).otherwise(False)
    if kind == "phone":
        return F.char_length(digits).between(8, 15)
    return F.lit(True)


def _needed(kind: str, text: Column) -> Column:
    return text.contains("@") if kind == "email" else text.rlike(NEEDS[kind])


def base_spans(text: Column, kind: str) -> Column:
    """The spans of one certain format; matches that don't hold up are dropped without another try."""
    return F.when(_needed(kind, text), F.filter(matches(text, PATTERNS[kind]), lambda s: valid(kind, s["value"]))).otherwise(none())


def _with_words(spans: Column, kind: str, sure: bool) -> Column:
    """Add to each span the words around it, in lower case: two before, and one on each side.

    Words count up to the next match of the same format, however far away; surroundings without any are left out.
    """
    def add(s: Column) -> Column:
        def backwards(group: int) -> Column:
            return F.lower(F.reverse(F.regexp_extract(F.reverse(s["before"]), r"^\P{L}*+(\p{L}++)(?:\P{L}++(\p{L}++))?", group)))
        one, next_ = backwards(1), F.lower(F.regexp_extract(s["after"], r"^\P{L}*+(\p{L}++)", 1))
        around = F.array(F.when(one != "", F.concat_ws(" ", backwards(2), one, F.lit("_"))),
                         F.when((one != "") | (next_ != ""), F.concat_ws(" ", one, F.lit("_"), next_)))
        return F.struct(F.lit(kind).alias("kind"), F.lit(sure).alias("sure"), s["start"].alias("start"), s["end"].alias("end"), s["value"].alias("value"),
                        F.array_compact(around).alias("around"))
    return F.transform(spans, add)


def _overlaps(which: Column) -> Column:
    """Whether a span overlaps another one of its text for which ``which`` holds."""
    order = ["start", "end", "kind", "sure"]
    before = Window.partitionBy("row").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    after = Window.partitionBy("row").orderBy(*map(F.desc, order)).rowsBetween(Window.unboundedPreceding, -1)
    return (F.coalesce(F.max(F.when(which, F.col("end"))).over(before) > F.col("start"), F.lit(False))
            | F.coalesce(F.min(F.when(which, F.col("start"))).over(after) < F.col("end"), F.lit(False)))


def _candidates(spans: DataFrame) -> DataFrame:
    """Drop candidates that overlap a certain span, and list in ``rivals`` the kinds of the other candidates that each one overlaps."""
    clear = spans.withColumn("taken", _overlaps(F.col("sure"))).where("sure OR NOT taken").drop("taken")
    return clear.withColumn("rivals", F.array_compact(F.array(*(F.when(_overlaps(F.col("kind") == k), k) for k in KINDS))))


def _apart(found: Column) -> Column:
    """Of overlapping spans only the one with the best score, or else the longest; the spans have ``score`` and ``length`` in front."""
    def add(kept: Column, s: Column) -> Column:
        return F.when(F.exists(kept, lambda k: (k["start"] < s["end"]) & (s["start"] < k["end"])), kept).otherwise(F.concat(kept, F.array(s)))
    best_first = F.sort_array(found, asc=False)
    return F.aggregate(best_first, F.slice(best_first, 1, 0), add)


def _best_apart(found: DataFrame) -> DataFrame:
    """One row per ``row`` with the spans ``found`` that are left once overlaps are settled, by start.

    Overlaps are settled within each chain of overlapping spans, so the work doesn't grow with the square of a text's spans.
    """
    in_order = Window.partitionBy("row").orderBy("start", "end", "kind")
    so_far = in_order.rowsBetween(Window.unboundedPreceding, -1)
    chains = (found.withColumn("first", F.coalesce(F.col("start") >= F.max("end").over(so_far), F.lit(True)))
              .withColumn("chain", F.sum(F.col("first").cast("long")).over(in_order.rowsBetween(Window.unboundedPreceding, 0))))
    spans = F.collect_list(F.struct("score", (F.col("end") - F.col("start")).alias("length"), "kind", "start", "end", "value"))
    return (chains.groupBy("row", "chain").agg(spans.alias("spans")).select("row", F.inline(_apart(F.col("spans"))))
            .groupBy("row").agg(F.sort_array(F.collect_list(F.struct("start", "end", "kind", "value"))).alias("found"))
            .select("row", F.transform("found", lambda s: F.struct(*(s[c].alias(c) for c in ("kind", "start", "end", "value")))).alias("found")))


def scored_patterns(seen: DataFrame, rounds: int = 3, min_score: float = 0.75, min_seeds: int = 5) -> DataFrame:
    """Score word patterns by the identifiers they surround; ``seen`` has ``kind``, ``around``, ``value``, ``sure`` and ``rivals``.

    Returns ``kind``, ``around``, ``score`` and ``seeds``. A pattern scores the sum of its distinct
    values' scores over one more than their number, values of other kinds included as zeros unless
    they overlap one of its own kind (``rivals``). A seed scores 1, any other value as much as its
    best pattern of the round before. Values beside a pattern that scores ``min_score`` or more with
    ``min_seeds`` seeds become seeds themselves, so each round can reveal patterns that no certain value has.
    """
    edges = stored(seen.groupBy("kind", "around", "value").agg(F.max("sure").alias("sure"), F.min("rivals").alias("rivals")), "pattern_graph")
    against = F.array(*(F.struct(F.lit(k).alias("kind"), F.count_if((F.col("kind") == k) | ~F.array_contains("rivals", k)).alias("n")) for k in KINDS))
    totals = edges.groupBy("around").agg(against.alias("of")).select("around", F.inline("of"))
    values = edges.where("sure").select("kind", "value", F.lit(1.0).alias("score")).distinct()
    for i in range(rounds):
        patterns = (edges.join(values, ["kind", "value"]).groupBy("kind", "around")
                    .agg(F.sum("score").alias("sum"), F.count_if(F.col("score") == 1).alias("seeds"))
                    .join(totals, ["kind", "around"]).select("kind", "around", (F.col("sum") / (F.col("n") + 1)).alias("score"), "seeds"))
        patterns = stored(patterns, "scored_patterns")
        if i < rounds - 1:
            seed = F.col("sure") | (F.col("score") >= min_score) & (F.col("seeds") >= min_seeds)
            values = (edges.join(patterns, ["kind", "around"])
                      .groupBy("kind", "value").agg(F.max(F.when(seed, 1.0).otherwise(F.col("score"))).alias("score")))
    return patterns


def find_personal_data(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", rounds: int = 3,
                       min_score: float = 0.75, min_seeds: int = 5) -> DataFrame:
    """One row per input row: ``id``, ``text_key``, an array of spans for each kind, and ``found``.

    ``email``, ``ip``, ``card`` and ``phone`` hold the certain spans. ``found`` holds candidates
    in the surroundings of patterns that score ``min_score`` or more with ``min_seeds`` distinct
    seeds (see ``scored_patterns``); they don't overlap. Null texts count as empty and have no spans.
    The time taken by a text grows with its length and hardly faster with its number of matches.
    """
    text = F.col("text")
    rows = docs.select(F.col(f"`{id_col}`").alias("id"), text_or_empty(f"`{text_col}`").alias("text"))
    rows = rows.withColumns({k: base_spans(text, k) for k in KINDS})
    sure = [_with_words(F.col(k), k, True) for k in KINDS]
    loose = [F.when(text.contains("@") if k == "email" else text.rlike(CANDIDATE_NEEDS[k]) & text.rlike(p), _with_words(matches(text, p), k, False))
             .otherwise(F.array().cast("array<struct<kind:string,sure:boolean,start:bigint,end:bigint,value:string,around:array<string>>>"))
             for k, p in CANDIDATES.items()]
    bare = {k: F.transform(k, lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"))).alias(k) for k in KINDS}
    rows = rows.select("id", text_key("text").alias("text_key"), *bare.values(), F.concat(*sure, *loose).alias("all"))
    rows = stored(rows.withColumn("row", F.monotonically_increasing_id()), "personal_data")

    each = stored(_candidates(rows.select("row", F.explode("all").alias("s")).select("row", "s.*")), "identifiers")
    seen = each.select("kind", F.explode("around").alias("around"), "value", "sure", "rivals")
    trusted = scored_patterns(seen, rounds, min_score, min_seeds).where((F.col("score") >= min_score) & (F.col("seeds") >= min_seeds))
    more = (each.where("NOT sure").select("row", "kind", "start", "end", "value", F.explode("around").alias("around"))
            .join(trusted.select("kind", "around", "score"), ["kind", "around"])
            .groupBy("row", "kind", "start", "end", "value").agg(F.max("score").alias("score")))
    more = _best_apart(more)
    return (rows.drop("all").join(more, "row", "left").drop("row")
            .withColumn("found", F.coalesce("found", F.array().cast("array<struct<kind:string,start:bigint,end:bigint,value:string>>"))))


def span_text(*columns: str) -> Column:
    """Certain spans as ``kind:start:end``, by kind and then start, comma-joined; with ``found`` the others too."""
    def ordered(column: str, kind: str | None = None) -> Column:
        def add(s: Column) -> Column:
            name = s["kind"] if kind is None else F.lit(kind)
            order = F.array_position(F.array(*map(F.lit, KINDS)), name)
            return F.struct(order.alias("order"), s["start"].alias("start"), s["end"].alias("end"), name.alias("kind"))
        return F.transform(column, add)

    spans = [ordered(k, k) for k in KINDS] + [ordered(c) for c in columns]
    return written(F.array_sort(F.concat(*spans)))


def redact(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with personal data replaced by ``[EMAIL]``, ``[IP]``, ``[CARD]`` or ``[PHONE]``, all columns kept.

    A null text stays null. Numbers known by their surroundings are cut out where they stand and
    nowhere else; certain formats are replaced after that, so none is left.
    """
    more = (find_personal_data(docs, id_col, text_col).where("size(found) > 0").groupBy("id", "text_key").agg(F.first("found").alias("found"))
            .withColumn("found", F.transform("found", lambda s: F.struct(*(s[c].alias(c) for c in ("start", "end", "kind"))))))
    more = stored(more, "found_personal_data")
    few = more.select(F.explode("found")).limit(BROADCAST_ROWS + 1).count() <= BROADCAST_ROWS
    text = F.col(f"docs.`{text_col}`")
    same = F.col(f"docs.`{id_col}`").eqNullSafe(F.col("more.id")) & (text_key(text) == F.col("more.text_key"))
    out = docs.alias("docs").join((F.broadcast(more) if few else more).alias("more"), same, "left")
    clean = F.when(F.col("more.found").isNull(), text).otherwise(
        replace_spans(text, F.col("more.found"), lambda s: F.concat(F.lit("["), F.upper(s["kind"]), F.lit("]"))))
    out = out.select(*(clean.alias(c) if c == text_col else F.col(f"docs.`{c}`") for c in docs.columns))
    for kind in KINDS:
        t = F.col(f"`{text_col}`")
        out = out.withColumn(text_col, F.when(_needed(kind, t), replace_matches(t, PATTERNS[kind], lambda v, k=kind: valid(k, v), f"[{kind.upper()}]")).otherwise(t))
    return out
