-- Per calendar month: borrowers whose decoded total reached their decoded limit, and the rest.
WITH l AS (SELECT uid, CAST(date_trunc('month', loan_time) AS DATE) AS month, CASE WHEN loan_amount IS NULL OR isnan(loan_amount) THEN NULL ELSE TRY_CAST(round_even(pow(5.0, loan_amount) - 1, 0) AS BIGINT) END AS a
           FROM t_loan WHERE uid IS NOT NULL AND loan_time IS NOT NULL),
t AS (SELECT month, uid, sum(a) AS total FROM l WHERE a IS NOT NULL GROUP BY month, uid),
u AS (SELECT uid, CASE WHEN "limit" IS NULL OR isnan("limit") THEN NULL ELSE TRY_CAST(round_even(pow(5.0, "limit") - 1, 0) AS BIGINT) END AS lim FROM t_user)
SELECT month, CASE WHEN t.total >= u.lim THEN 1 ELSE 0 END AS exceed, CAST(count(*) AS BIGINT) AS borrowers
FROM t LEFT JOIN u ON t.uid = u.uid GROUP BY 1, 2
