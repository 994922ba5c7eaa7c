"""Scalar column expressions.

All of these are built-in Spark expressions, so they run inside whole-stage
code generation and never leave the JVM.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

# Money in the source tables is masked as log_base(1 + amount).
MASK_BASE = 5

SECONDS_PER_DAY = 86400


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def decode_amount(c, base: float = MASK_BASE) -> Column:
    """Whole amount behind a masked value: ``base ** x - 1`` rounded half to even.

    Null when the input is null or NaN, or when the amount does not fit in a
    64-bit integer.
    """
    b = base.cast("double") if isinstance(base, Column) else F.lit(float(base))
    amount = F.bround(F.pow(b, _col(c)) - F.lit(1.0), 0).try_cast("long")
    # The cast turns 2 ** 63 into the largest long; one more doesn't fit, which makes it null.
    return F.try_add(amount, F.lit(1)) - F.lit(1)


def decode_or_zero(c, base: float = MASK_BASE) -> Column:
    """Like :func:`decode_amount`, but a value that cannot be decoded counts as 0."""
    return F.coalesce(decode_amount(c, base), F.lit(0).cast("long"))


def mask_amount(c, base: float = MASK_BASE) -> Column:
    """Mask a whole amount the way the source tables store money."""
    return F.log(float(base), F.lit(1.0) + _col(c).cast("double"))


def month_start(ts) -> Column:
    """First day of the calendar month of a date or timestamp."""
    return F.trunc(_col(ts).cast("date"), "month")


def daypart(ts) -> Column:
    """Part of the day by hour: 1 is 8-11, 2 is 12-15, 3 is 16-19, 4 is 20-23,
    5 is 4-7 and 6 is 0-3."""
    # A lookup reads the hour once; a chain of conditions would do so for each of them.
    return F.element_at(F.array(*map(F.lit, (6, 5, 1, 2, 3, 4))), F.shiftright(F.hour(_col(ts)), 2) + F.lit(1))


def daypart_label(ts, prefix: str) -> Column:
    """``{prefix}_hour_0N`` label of the part of the day (see :func:`daypart`)."""
    return F.concat(F.lit(f"{prefix}_hour_0"), daypart(ts).cast("string"))


def calendar_parts(ts) -> list[Column]:
    """Calendar month (1-12) and hour of the day (0-23) of a typed timestamp."""
    t = _col(ts)
    return [F.month(t).alias("month"), F.hour(t).alias("hour")]


def age_days(ts, cutoff) -> Column:
    """Whole days from an event (date or zone-less timestamp) to the cutoff, floored.

    An event at 23:00 on the eve of the cutoff is 0 days old.
    """
    secs = F.timestamp_diff("SECOND", _col(ts).cast("timestamp_ntz"), _col(cutoff).cast("timestamp_ntz"))
    return F.floor(secs / F.lit(SECONDS_PER_DAY)).cast("int")


def age_weeks(days) -> Column:
    """Nearest whole week of an age in days, ``floor((days + 3) / 7)``."""
    return F.floor((_col(days) + F.lit(3)) / F.lit(7)).cast("int")


def recency_weight(weeks) -> Column:
    """``1 / (1 + weeks)``: recent events weigh more."""
    return F.lit(1.0) / (F.lit(1.0) + _col(weeks))


def net_payment(price, qty, discount) -> Column:
    """``max(price * qty - discount, 0)`` on decoded amounts."""
    gross = F.try_multiply(_col(price), _col(qty).cast("long"))
    return F.greatest(F.try_subtract(gross, _col(discount)), F.lit(0).cast("long"))


def array_stats(arr) -> Column:
    """Statistics of the non-null elements of a short numeric array.

    Returns a struct with ``count``, ``sum``, ``min``, ``max``, ``mean``,
    ``std`` (sample deviation, 0 for one element) and ``median`` (mean of the
    two middle elements for an even count). Used for per-month statistics,
    where the array holds one total per history month.
    """
    vals = F.filter(_col(arr), lambda x: x.isNotNull())
    n = F.size(vals)
    total = F.aggregate(vals, F.lit(0).cast("long"), lambda acc, x: acc + x)
    mean = total / n
    sq = F.aggregate(vals, F.lit(0.0), lambda acc, x: acc + (x - mean) * (x - mean))
    std = F.when(n > 1, F.sqrt(sq / (n - 1))).when(n == 1, F.lit(0.0))
    srt = F.array_sort(vals)
    lo = F.element_at(srt, F.floor((n - 1) / 2).cast("int") + 1)
    hi = F.element_at(srt, F.ceil((n - 1) / 2).cast("int") + 1)
    empty = n == 0
    return F.struct(
        n.cast("long").alias("count"),
        F.when(~empty, total).alias("sum"),
        F.array_min(vals).alias("min"),
        F.array_max(vals).alias("max"),
        F.when(~empty, mean).alias("mean"),
        std.alias("std"),
        F.when(~empty, (lo + hi) / 2.0).alias("median"),
    )


# Coefficients of the AS 241 rational approximations to the inverse normal
# distribution function (Wichura, 1988, algorithm PPND16), in the published order:
# central region (|p - 0.5| <= 0.425), numerator A0..A7 and denominator B1..B7.
_AS241_A = [3.3871328727963666080e0, 1.3314166789178437745e2, 1.9715909503065514427e3,
            1.3731693765509461125e4, 4.5921953931549871457e4, 6.7265770927008700853e4,
            3.3430575583588128105e4, 2.5090809287301226727e3]
_AS241_B = [1.0, 4.2313330701600911252e1, 6.8718700749205790830e2, 5.3941960214247511077e3,
            2.1213794301586595867e4, 3.9307895800092710610e4, 2.8729085735721942674e4,
            5.2264952788528545610e3]
# Intermediate tail (r <= 5), numerator C0..C7 and denominator D1..D7.
_AS241_C = [1.42343711074968357734e0, 4.63033784615654529590e0, 5.76949722146069140550e0,
            3.64784832476320460504e0, 1.27045825245236838258e0, 2.41780725177450611770e-1,
            2.27238449892691845833e-2, 7.74545014278341407640e-4]
_AS241_D = [1.0, 2.05319162663775882187e0, 1.67638483018380384940e0, 6.89767334985100004550e-1,
            1.48103976427480074590e-1, 1.51986665636164571966e-2, 5.47593808499534494600e-4,
            1.05075007164441684324e-9]
# Far tail (r > 5), numerator E0..E7 and denominator F1..F7.
_AS241_E = [6.65790464350110377720e0, 5.46378491116411436990e0, 1.78482653991729133580e0,
            2.96560571828504891230e-1, 2.65321895265761230930e-2, 1.24266094738807843860e-3,
            2.71155556874348757815e-5, 2.01033439929228813265e-7]
_AS241_F = [1.0, 5.99832206555887937690e-1, 1.36929880922735805310e-1, 1.48753612908506148525e-2,
            7.86869131145613259100e-4, 1.84631831751005468180e-5, 1.42151175831644588870e-7,
            2.04426310338993978564e-15]


def _poly(coefs, x: Column) -> Column:
    acc = F.lit(coefs[-1])
    for c in reversed(coefs[:-1]):
        acc = acc * x + F.lit(c)
    return acc


def normal_quantile(p) -> Column:
    """Standard normal quantile of a probability in (0, 1), as a column expression.

    Spark has no inverse normal distribution function, so this evaluates
    Wichura's AS 241 approximation (about 16 significant digits).
    """
    p = _col(p).cast("double")
    q = p - F.lit(0.5)
    r_c = F.lit(0.180625) - q * q
    central = q * _poly(_AS241_A, r_c) / _poly(_AS241_B, r_c)
    r = F.sqrt(-F.log(F.least(p, F.lit(1.0) - p)))
    mid_r = r - F.lit(1.6)
    far_r = r - F.lit(5.0)
    tail = F.when(r <= 5.0, _poly(_AS241_C, mid_r) / _poly(_AS241_D, mid_r)).otherwise(
        _poly(_AS241_E, far_r) / _poly(_AS241_F, far_r))
    signed_tail = F.when(q < 0, -tail).otherwise(tail)
    return (F.when((p <= 0) | (p >= 1) | p.isNull(), F.lit(None).cast("double"))
            .when(F.abs(q) <= 0.425, central).otherwise(signed_tail))


def gaussian_kernel(u) -> Column:
    """Standard normal density ``exp(-u^2 / 2) / sqrt(2 pi)``."""
    u = _col(u)
    return F.exp(-(u * u) / 2.0) / F.lit(math.sqrt(2.0 * math.pi))
