-- Accepted loans: uid, time and a 1/3/6/12 plan present, amount decodable; amount decoded.
SELECT uid, loan_time, CASE WHEN loan_amount IS NULL OR isnan(loan_amount) THEN NULL ELSE TRY_CAST(round_even(pow(5.0, loan_amount) - 1, 0) AS BIGINT) END AS loan_amount, plannum,
       CAST(month(loan_time) AS INTEGER) AS month, CAST(year(loan_time) AS INTEGER) AS year
FROM t_loan
WHERE uid IS NOT NULL AND loan_time IS NOT NULL AND plannum IN (1, 3, 6, 12)
  AND CASE WHEN loan_amount IS NULL OR isnan(loan_amount) THEN NULL ELSE TRY_CAST(round_even(pow(5.0, loan_amount) - 1, 0) AS BIGINT) END IS NOT NULL
