-- Per clicking user as of 2016-11-01: newest click week, mean gap between distinct click weeks.
WITH h AS (
    SELECT uid, click_time, pid, param,
           CAST(floor((floor(epoch(TIMESTAMP '2016-11-01 00:00:00' - click_time) / 86400) + 3) / 7.0) AS INTEGER) AS week,
           (year(click_time) * 12 + month(click_time)) - (2016 * 12 + 11) + 4 AS slot,
           CASE WHEN hour(click_time) BETWEEN 8 AND 11 THEN 1 WHEN hour(click_time) BETWEEN 12 AND 15 THEN 2
                WHEN hour(click_time) BETWEEN 16 AND 19 THEN 3 WHEN hour(click_time) BETWEEN 20 AND 23 THEN 4
                WHEN hour(click_time) BETWEEN 4 AND 7 THEN 5 ELSE 6 END AS daypart
    FROM t_click
    WHERE uid IS NOT NULL AND click_time >= TIMESTAMP '2016-08-01 00:00:00'
      AND click_time < TIMESTAMP '2016-11-01 00:00:00'
),
g AS (SELECT uid, min(week) AS wmin, max(week) AS wmax, count(DISTINCT week) AS n FROM h GROUP BY uid),
c AS (SELECT uid, wmin, CASE WHEN n >= 2 THEN (wmax - wmin) / (n - 1.0) ELSE CAST(13 - wmin AS DOUBLE) END AS gap FROM g)
SELECT uid, CAST(wmin AS INTEGER) AS last_click_interval, 13 AS per_click_interval,
       gap AS per_interval, gap - wmin AS exceed_interval
FROM c
