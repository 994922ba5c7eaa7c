-- Every loan spread over its instalment months, summed per calendar month.
WITH l AS (SELECT uid, date_trunc('month', loan_time) AS m, plannum AS p, CASE WHEN loan_amount IS NULL OR isnan(loan_amount) THEN NULL ELSE TRY_CAST(round_even(pow(5.0, loan_amount) - 1, 0) AS BIGINT) END AS a
           FROM t_loan WHERE uid IS NOT NULL AND loan_time IS NOT NULL AND plannum > 0),
k AS (SELECT * FROM l WHERE a IS NOT NULL),
i AS (SELECT uid, m + to_months(CAST(unnest(range(1, p + 1)) AS INTEGER)) AS m, a / p AS due FROM k),
months AS (SELECT unnest(generate_series((SELECT min(m) FROM k), CAST((SELECT max(m) FROM i) AS TIMESTAMP), INTERVAL 1 MONTH)) AS m),
o AS (SELECT m, sum(a) AS lent FROM k GROUP BY m),
d AS (SELECT m, sum(due) AS due, count(DISTINCT uid) AS b FROM i GROUP BY m)
SELECT CAST(m AS DATE) AS month, CAST(coalesce(lent, 0) AS BIGINT) AS lent, round(coalesce(due, 0), 2) AS due,
       coalesce(b, 0) AS borrowers_due,
       round(sum(coalesce(lent, 0)) OVER (ORDER BY m) - sum(coalesce(due, 0)) OVER (ORDER BY m), 2) AS outstanding
FROM months LEFT JOIN o USING (m) LEFT JOIN d USING (m)
