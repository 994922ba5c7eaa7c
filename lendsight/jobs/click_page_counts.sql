-- Clicks per page code, whole click log.
SELECT pid, CAST(count(*) AS BIGINT) AS clicks FROM t_click WHERE pid IS NOT NULL GROUP BY pid
