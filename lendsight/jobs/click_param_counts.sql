-- Clicks per page parameter code, whole click log.
SELECT param, CAST(count(*) AS BIGINT) AS clicks FROM t_click WHERE param IS NOT NULL GROUP BY param
