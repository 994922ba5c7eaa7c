-- Final table of the loan stream: loans and decoded amount per user and calendar month (any year).
SELECT uid, CAST(date_trunc('month', loan_time) AS DATE) AS month, CAST(count(*) AS BIGINT) AS loans,
       CAST(sum(a) AS BIGINT) AS loan_amount
FROM (SELECT uid, loan_time, CASE WHEN loan_amount IS NULL OR isnan(loan_amount) THEN NULL ELSE TRY_CAST(round_even(pow(5.0, loan_amount) - 1, 0) AS BIGINT) END AS a FROM t_loan)
WHERE uid IS NOT NULL AND loan_time IS NOT NULL AND a IS NOT NULL GROUP BY 1, 2
