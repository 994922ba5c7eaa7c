-- Clicks per user, whole click log.
SELECT uid, CAST(count(*) AS BIGINT) AS clicks FROM t_click WHERE uid IS NOT NULL GROUP BY uid
