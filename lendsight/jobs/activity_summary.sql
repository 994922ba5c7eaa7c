-- Per log: rows, distinct users, rows per user.
SELECT 't_loan' AS table_name, CAST(count(*) AS BIGINT) AS rows, CAST(count(DISTINCT uid) AS BIGINT) AS users,
       CAST(count(uid) AS DOUBLE) / nullif(count(DISTINCT uid), 0) AS rows_per_user FROM t_loan
UNION ALL SELECT 't_click', count(*), count(DISTINCT uid), CAST(count(uid) AS DOUBLE) / nullif(count(DISTINCT uid), 0) FROM t_click
UNION ALL SELECT 't_order', count(*), count(DISTINCT uid), CAST(count(uid) AS DOUBLE) / nullif(count(DISTINCT uid), 0) FROM t_order
UNION ALL SELECT 't_loan_sum', count(*), count(DISTINCT uid), CAST(count(uid) AS DOUBLE) / nullif(count(DISTINCT uid), 0) FROM t_loan_sum
