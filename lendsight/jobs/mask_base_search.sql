-- Candidate masking bases 2-10 ranked by the share of borrowers whose decoded November
-- loans equal their decoded November total (rank 1 is the largest; ties to the smaller base).
WITH b AS (SELECT CAST(range AS INTEGER) AS base FROM range(2, 11)),
d AS (SELECT base, uid, sum(a) AS total FROM (
        SELECT b.base, l.uid, CASE WHEN l.loan_amount IS NULL OR isnan(l.loan_amount) THEN NULL ELSE TRY_CAST(round_even(pow(CAST(b.base AS DOUBLE), l.loan_amount) - 1, 0) AS BIGINT) END AS a FROM t_loan l, b
        WHERE l.uid IS NOT NULL AND l.loan_time >= TIMESTAMP '2016-11-01' AND l.loan_time < TIMESTAMP '2016-12-01')
      WHERE a IS NOT NULL GROUP BY base, uid),
s AS (SELECT * FROM (SELECT b.base, t.uid, CASE WHEN t.loan_sum IS NULL OR isnan(t.loan_sum) THEN NULL ELSE TRY_CAST(round_even(pow(CAST(b.base AS DOUBLE), t.loan_sum) - 1, 0) AS BIGINT) END AS lab FROM t_loan_sum t, b) WHERE lab IS NOT NULL),
e AS (SELECT d.base, count(*) AS users, count_if(s.lab = d.total) AS exact, avg(CAST(abs(s.lab - d.total) AS DOUBLE)) AS mad
      FROM d JOIN s ON d.base = s.base AND d.uid = s.uid GROUP BY d.base)
SELECT b.base, CAST(coalesce(e.users, 0) AS BIGINT) AS users, CAST(coalesce(e.exact, 0) AS BIGINT) AS exact_users, e.mad AS mean_abs_diff,
       CAST(row_number() OVER (ORDER BY e.exact / e.users DESC NULLS LAST, b.base) AS INTEGER) AS rank
FROM b LEFT JOIN e ON b.base = e.base
