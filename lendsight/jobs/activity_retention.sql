WITH active AS (
  SELECT DISTINCT 't_loan' AS log, uid, date_trunc('month', loan_time)::DATE AS month FROM t_loan WHERE uid IS NOT NULL AND loan_time IS NOT NULL
  UNION ALL
  SELECT DISTINCT 't_click', uid, date_trunc('month', click_time)::DATE FROM t_click WHERE uid IS NOT NULL
  UNION ALL
  SELECT DISTINCT 't_order', uid, date_trunc('month', buy_time)::DATE FROM t_order WHERE uid IS NOT NULL AND buy_time IS NOT NULL),
months AS (SELECT log, month, count(*) AS users FROM active GROUP BY ALL),
back AS (
  SELECT a.log, a.month, b.month AS later_month, count(*) AS n
  FROM active a JOIN active b ON a.log = b.log AND a.uid = b.uid AND a.month < b.month GROUP BY ALL)
SELECT a.log AS table_name, a.month, b.month AS later_month, a.users, coalesce(n, 0) AS returning, coalesce(n, 0) / a.users AS retention
FROM months a JOIN months b ON a.log = b.log AND a.month < b.month
LEFT JOIN back r ON r.log = a.log AND r.month = a.month AND r.later_month = b.month
