-- Per clicking user as of 2016-11-01: clicks and click shares per part of the day.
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
)
SELECT uid,
       CAST(count(*) FILTER (WHERE daypart = 1) AS BIGINT) AS click_hour_01,
       CAST(count(*) FILTER (WHERE daypart = 2) AS BIGINT) AS click_hour_02,
       CAST(count(*) FILTER (WHERE daypart = 3) AS BIGINT) AS click_hour_03,
       CAST(count(*) FILTER (WHERE daypart = 4) AS BIGINT) AS click_hour_04,
       CAST(count(*) FILTER (WHERE daypart = 5) AS BIGINT) AS click_hour_05,
       CAST(count(*) FILTER (WHERE daypart = 6) AS BIGINT) AS click_hour_06,
       count(*) FILTER (WHERE daypart = 1) / count(*) AS per_hour_click01,
       count(*) FILTER (WHERE daypart = 2) / count(*) AS per_hour_click02,
       count(*) FILTER (WHERE daypart = 3) / count(*) AS per_hour_click03,
       count(*) FILTER (WHERE daypart = 4) / count(*) AS per_hour_click04,
       count(*) FILTER (WHERE daypart = 5) / count(*) AS per_hour_click05,
       count(*) FILTER (WHERE daypart = 6) / count(*) AS per_hour_click06
FROM h GROUP BY uid
