-- Accepted monthly totals: uid present and unique, month 11; total decoded.
SELECT uid, month, loan_sum, CASE WHEN loan_sum IS NULL OR isnan(loan_sum) THEN NULL ELSE TRY_CAST(round_even(pow(5.0, loan_sum) - 1, 0) AS BIGINT) END AS amount
FROM t_loan_sum
WHERE month = 11 AND uid IN (SELECT uid FROM t_loan_sum WHERE uid IS NOT NULL GROUP BY uid HAVING count(*) = 1)
