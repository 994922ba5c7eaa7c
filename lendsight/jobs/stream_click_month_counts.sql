-- Final table of the click stream: clicks and distinct page codes per user and calendar month.
SELECT uid, CAST(date_trunc('month', click_time) AS DATE) AS month, CAST(count(*) AS BIGINT) AS clicks,
       CAST(count(DISTINCT pid) AS BIGINT) AS pages
FROM t_click WHERE uid IS NOT NULL AND click_time IS NOT NULL GROUP BY 1, 2
