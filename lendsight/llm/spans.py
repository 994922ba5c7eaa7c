"""Where patterns match inside texts, with SQL functions alone."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

SPAN = "struct<start:bigint,end:bigint,value:string,part:string,before:string,after:string>"


def running(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Each element combined with all before it, such as running sums, in n log n steps for n elements.

    Every pass combines an element with the one 1, 2, 4, ... places before it.
    """
    def add(state: Column, gap: Column) -> Column:
        def one(x: Column, i: Column) -> Column:
            before = F.get(state, i - gap)
            return F.when(before.isNull(), x).otherwise(combine(x, before))
        return F.transform(state, one)

    passes = F.ceil(F.log2(F.greatest(F.size(values), F.lit(1)))).cast("int")
    gaps = F.transform(F.slice(F.sequence(F.lit(0), passes), F.lit(1), passes), lambda k: F.call_function("shiftleft", F.lit(1), k))
    return F.aggregate(gaps, values, add)


def let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once, however often it is used."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def matches(text: Column, pattern: str, part: int = 0) -> Column:
    """All leftmost, non-overlapping matches of a Java pattern, in order, as an array of ``SPAN``.

    Positions count code points, ``end`` is exclusive, and ``part`` is the text of that group;
    ``before`` and ``after`` are the texts up to the neighbouring matches. The lengths of matches and of the
    text between them give the positions, so a text is searched a fixed number of times.
    """
    whole = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    parts = whole if part == 0 else F.regexp_extract_all(text, F.lit(pattern), F.lit(part))

    def placed(found: Column, gaps: Column) -> Column:
        steps = F.transform(found, lambda m, i: (F.char_length(F.get(gaps, i)) + F.char_length(m["v"])).cast("long"))
        ends = let(steps, lambda x: running(x, lambda a, b: a + b))
        return let(ends, lambda e: F.transform(found, lambda m, i: F.struct(
            (F.get(e, i) - F.char_length(m["v"])).alias("start"), F.get(e, i).alias("end"), m["v"].alias("value"), m["p"].alias("part"),
            F.get(gaps, i).alias("before"), F.get(gaps, i + 1).alias("after"))))

    found = F.zip_with(whole, parts, lambda v, p: F.struct(v.alias("v"), p.alias("p")))
    return let(F.struct(found.alias("found"), F.split(text, pattern, -1).alias("gaps")), lambda x: placed(x["found"], x["gaps"]))


def none() -> Column:
    return F.array().cast(f"array<{SPAN}>")


def replace_matches(text: Column, pattern: str, valid: Callable[[Column], Column], by: str) -> Column:
    """Replace those matches of a pattern for which ``valid`` holds."""
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    return F.array_join(F.zip_with(F.split(text, pattern, -1), found, lambda gap, v: F.concat(
        gap, F.when(v.isNull(), "").when(valid(v), by).otherwise(v))), "")


def replace_spans(text: Column, spans: Column, by: Callable[[Column], Column]) -> Column:
    """Replace spans (``start``, ``end``) that don't overlap by what ``by`` returns for each.

    The text is cut as UTF-32, where a position can be reached without reading what comes before it.
    """
    def cut(whole: Column, start: Column, end: Column) -> Column:
        mark = F.lit(bytearray(b"\x00\x00\xfe\xff"))  # so that a mark that belongs to the text itself is kept
        return F.decode(F.concat(mark, F.substring(whole, (start * 4 + 1).cast("int"), ((end - start) * 4).cast("int"))), "UTF-32")

    def joined(x: Column) -> Column:
        def one(s: Column, i: Column) -> Column:
            return F.concat(cut(x["whole"], F.coalesce(F.get(x["spans"], i - 1)["end"], F.lit(0)), s["start"]), by(s))
        last = F.coalesce(F.get(x["spans"], F.size(x["spans"]) - 1)["end"], F.lit(0))
        return F.concat(F.array_join(F.transform(x["spans"], one), ""), cut(x["whole"], last, F.octet_length(x["whole"]) / 4))

    return let(F.struct(F.encode(text, "UTF-32").alias("whole"), F.array_sort(spans).alias("spans")), joined)


def written(spans: Column, kind: str | None = None) -> Column:
    """``kind:start:end`` of each span, comma-joined."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", s["kind"] if kind is None else F.lit(kind), s["start"].cast("string"), s["end"].cast("string"))), ",")
