-- Per clicking user as of 2016-11-01: statistics of monthly click counts over months with clicks.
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
m AS (SELECT uid, slot, count(*) AS n FROM h GROUP BY uid, slot)
SELECT uid, CAST(max(n) AS BIGINT) AS click_month_max, CAST(min(n) AS BIGINT) AS click_month_min,
       CAST(avg(n) AS DOUBLE) AS click_month_mean, CAST(median(n) AS DOUBLE) AS click_month_median,
       coalesce(stddev_samp(n), 0.0) AS click_month_std, CAST(count(*) AS BIGINT) AS click_month_count,
       CAST(sum(n) AS BIGINT) AS click_month_sum
FROM m GROUP BY uid
