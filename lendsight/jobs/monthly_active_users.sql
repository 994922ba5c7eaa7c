-- Distinct active users per log and calendar month.
SELECT 't_loan' AS table_name, CAST(date_trunc('month', loan_time) AS DATE) AS month, CAST(count(DISTINCT uid) AS BIGINT) AS users
FROM t_loan WHERE uid IS NOT NULL AND loan_time IS NOT NULL GROUP BY 2
UNION ALL SELECT 't_click', CAST(date_trunc('month', click_time) AS DATE), count(DISTINCT uid)
FROM t_click WHERE uid IS NOT NULL AND click_time IS NOT NULL GROUP BY 2
UNION ALL SELECT 't_order', CAST(date_trunc('month', buy_time) AS DATE), count(DISTINCT uid)
FROM t_order WHERE uid IS NOT NULL AND buy_time IS NOT NULL GROUP BY 2
