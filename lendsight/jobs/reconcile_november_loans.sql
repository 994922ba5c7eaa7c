-- Decoded November 2016 loans per user against the decoded November total.
WITH d AS (SELECT uid, sum(a) AS loan_total FROM (
             SELECT uid, CASE WHEN loan_amount IS NULL OR isnan(loan_amount) THEN NULL ELSE TRY_CAST(round_even(pow(5.0, loan_amount) - 1, 0) AS BIGINT) END AS a FROM t_loan
             WHERE uid IS NOT NULL AND loan_time >= TIMESTAMP '2016-11-01' AND loan_time < TIMESTAMP '2016-12-01')
           WHERE a IS NOT NULL GROUP BY uid),
s AS (SELECT uid, CASE WHEN loan_sum IS NULL OR isnan(loan_sum) THEN NULL ELSE TRY_CAST(round_even(pow(5.0, loan_sum) - 1, 0) AS BIGINT) END AS loan_sum FROM t_loan_sum WHERE month = 11)
SELECT coalesce(d.uid, s.uid) AS uid, CAST(d.loan_total AS BIGINT) AS loan_total, s.loan_sum,
       CAST(s.loan_sum - d.loan_total AS BIGINT) AS diff
FROM d FULL OUTER JOIN s ON d.uid = s.uid
