-- Ten bins of monthly total minus logged loans, on masked and on decoded amounts.
WITH l AS (SELECT uid, loan_amount AS x, CASE WHEN loan_amount IS NULL OR isnan(loan_amount) THEN NULL ELSE TRY_CAST(round_even(pow(5.0, loan_amount) - 1, 0) AS BIGINT) END AS a FROM t_loan
           WHERE uid IS NOT NULL AND loan_time >= TIMESTAMP '2016-11-01' AND loan_time < TIMESTAMP '2016-12-01'),
g AS (SELECT uid, sum(x) AS x, sum(a) AS a FROM l WHERE a IS NOT NULL GROUP BY uid),
s AS (SELECT uid, loan_sum, CASE WHEN loan_sum IS NULL OR isnan(loan_sum) THEN NULL ELSE TRY_CAST(round_even(pow(5.0, loan_sum) - 1, 0) AS BIGINT) END AS total FROM t_loan_sum WHERE month = 11),
d AS (SELECT loan_sum - x AS masked, CAST(total - a AS DOUBLE) AS decoded FROM g JOIN s USING (uid) WHERE total IS NOT NULL),
v AS (SELECT 'masked' AS unit, masked AS v FROM d UNION ALL SELECT 'decoded', decoded FROM d),
r AS (SELECT unit, CASE WHEN min(v) = max(v) THEN min(v) - 0.5 ELSE min(v) END AS a,
             CASE WHEN min(v) = max(v) THEN max(v) + 0.5 ELSE max(v) END AS z FROM v GROUP BY unit),
b AS (SELECT unit, CAST(b AS INTEGER) AS bin, a + (b - 1) * ((z - a) / 10) AS lo,
             CASE WHEN b = 10 THEN z ELSE a + b * ((z - a) / 10) END AS hi FROM r, range(1, 11) t(b))
SELECT b.unit, bin, lo, hi, count(v.v) AS count
FROM b LEFT JOIN v ON v.unit = b.unit AND v.v >= lo AND (v.v < hi OR (bin = 10 AND v.v <= hi))
GROUP BY ALL
