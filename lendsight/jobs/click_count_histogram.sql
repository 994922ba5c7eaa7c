-- Ten equal-width bins of clicks per user.
-- Bin b holds lo <= v < hi (the last bin also v = max); equal values widen the range by 0.5.
WITH v AS (SELECT CAST(count(*) AS DOUBLE) AS v FROM t_click WHERE uid IS NOT NULL GROUP BY uid),
s AS (SELECT CASE WHEN min(v) = max(v) THEN min(v) - 0.5 ELSE min(v) END AS lo0,
             CASE WHEN min(v) = max(v) THEN max(v) + 0.5 ELSE max(v) END AS hi0, count(*) AS n FROM v),
b AS (SELECT CAST(range + 1 AS INTEGER) AS bin, lo0 + range * (hi0 - lo0) / 10 AS lo,
             CASE WHEN range = 9 THEN hi0 ELSE lo0 + (range + 1) * (hi0 - lo0) / 10 END AS hi
      FROM range(10), s WHERE s.n > 0)
SELECT b.bin, b.lo, b.hi,
       CAST(count(v.v) AS BIGINT) AS count
FROM b LEFT JOIN v ON v.v >= b.lo AND (v.v < b.hi OR (b.bin = 10 AND v.v <= b.hi))
GROUP BY b.bin, b.lo, b.hi
