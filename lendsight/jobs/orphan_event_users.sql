-- Per log: rows and distinct users whose uid is not in the register, and rows without a uid.
SELECT 't_loan' AS table_name, CAST(count(*) FILTER (WHERE e.uid IS NOT NULL AND u.uid IS NULL) AS BIGINT) AS orphan_rows, CAST(count(DISTINCT e.uid) FILTER (WHERE e.uid IS NOT NULL AND u.uid IS NULL) AS BIGINT) AS orphan_users, CAST(count(*) FILTER (WHERE e.uid IS NULL) AS BIGINT) AS null_uid_rows FROM t_loan e LEFT JOIN (SELECT DISTINCT uid FROM t_user) u ON e.uid = u.uid
UNION ALL
SELECT 't_click' AS table_name, CAST(count(*) FILTER (WHERE e.uid IS NOT NULL AND u.uid IS NULL) AS BIGINT) AS orphan_rows, CAST(count(DISTINCT e.uid) FILTER (WHERE e.uid IS NOT NULL AND u.uid IS NULL) AS BIGINT) AS orphan_users, CAST(count(*) FILTER (WHERE e.uid IS NULL) AS BIGINT) AS null_uid_rows FROM t_click e LEFT JOIN (SELECT DISTINCT uid FROM t_user) u ON e.uid = u.uid
UNION ALL
SELECT 't_order' AS table_name, CAST(count(*) FILTER (WHERE e.uid IS NOT NULL AND u.uid IS NULL) AS BIGINT) AS orphan_rows, CAST(count(DISTINCT e.uid) FILTER (WHERE e.uid IS NOT NULL AND u.uid IS NULL) AS BIGINT) AS orphan_users, CAST(count(*) FILTER (WHERE e.uid IS NULL) AS BIGINT) AS null_uid_rows FROM t_order e LEFT JOIN (SELECT DISTINCT uid FROM t_user) u ON e.uid = u.uid
UNION ALL
SELECT 't_loan_sum' AS table_name, CAST(count(*) FILTER (WHERE e.uid IS NOT NULL AND u.uid IS NULL) AS BIGINT) AS orphan_rows, CAST(count(DISTINCT e.uid) FILTER (WHERE e.uid IS NOT NULL AND u.uid IS NULL) AS BIGINT) AS orphan_users, CAST(count(*) FILTER (WHERE e.uid IS NULL) AS BIGINT) AS null_uid_rows FROM t_loan_sum e LEFT JOIN (SELECT DISTINCT uid FROM t_user) u ON e.uid = u.uid
