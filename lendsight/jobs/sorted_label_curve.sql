-- Masked November totals in ascending order with their ranks.
SELECT CAST(row_number() OVER (ORDER BY loan_sum) AS BIGINT) AS rank, loan_sum AS value
FROM t_loan_sum WHERE loan_sum IS NOT NULL AND NOT isnan(loan_sum)
