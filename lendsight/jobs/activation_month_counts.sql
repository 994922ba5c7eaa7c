-- Users activated per calendar month.
SELECT CAST(date_trunc('month', active_date) AS DATE) AS month, CAST(count(*) AS BIGINT) AS users
FROM t_user WHERE active_date IS NOT NULL GROUP BY 1
