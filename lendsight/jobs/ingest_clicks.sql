-- Accepted clicks: uid and time present; repeats kept.
SELECT uid, click_time, pid, param, CAST(month(click_time) AS INTEGER) AS month, CAST(year(click_time) AS INTEGER) AS year
FROM t_click WHERE uid IS NOT NULL AND click_time IS NOT NULL
