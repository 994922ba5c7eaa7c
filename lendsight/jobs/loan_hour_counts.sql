-- Loans per hour of the day, whole loan log.
SELECT CAST(hour(loan_time) AS INTEGER) AS hour, CAST(count(*) AS BIGINT) AS loans
FROM t_loan WHERE loan_time IS NOT NULL GROUP BY 1
