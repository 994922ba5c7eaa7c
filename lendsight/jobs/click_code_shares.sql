-- Per clicking user as of 2016-11-01: recency-weighted clicks and shares of clicks per
-- page code (1-10) and page parameter code (1-48), smoothed by one extra click.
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
SELECT uid, sum(1.0 / (1 + week)) AS interval_weight,
       count(*) FILTER (WHERE pid = 1) / (count(*) + 1.0) AS pid_1,
       count(*) FILTER (WHERE pid = 2) / (count(*) + 1.0) AS pid_2,
       count(*) FILTER (WHERE pid = 3) / (count(*) + 1.0) AS pid_3,
       count(*) FILTER (WHERE pid = 4) / (count(*) + 1.0) AS pid_4,
       count(*) FILTER (WHERE pid = 5) / (count(*) + 1.0) AS pid_5,
       count(*) FILTER (WHERE pid = 6) / (count(*) + 1.0) AS pid_6,
       count(*) FILTER (WHERE pid = 7) / (count(*) + 1.0) AS pid_7,
       count(*) FILTER (WHERE pid = 8) / (count(*) + 1.0) AS pid_8,
       count(*) FILTER (WHERE pid = 9) / (count(*) + 1.0) AS pid_9,
       count(*) FILTER (WHERE pid = 10) / (count(*) + 1.0) AS pid_10,
       count(*) FILTER (WHERE param = 1) / (count(*) + 1.0) AS param_1,
       count(*) FILTER (WHERE param = 2) / (count(*) + 1.0) AS param_2,
       count(*) FILTER (WHERE param = 3) / (count(*) + 1.0) AS param_3,
       count(*) FILTER (WHERE param = 4) / (count(*) + 1.0) AS param_4,
       count(*) FILTER (WHERE param = 5) / (count(*) + 1.0) AS param_5,
       count(*) FILTER (WHERE param = 6) / (count(*) + 1.0) AS param_6,
       count(*) FILTER (WHERE param = 7) / (count(*) + 1.0) AS param_7,
       count(*) FILTER (WHERE param = 8) / (count(*) + 1.0) AS param_8,
       count(*) FILTER (WHERE param = 9) / (count(*) + 1.0) AS param_9,
       count(*) FILTER (WHERE param = 10) / (count(*) + 1.0) AS param_10,
       count(*) FILTER (WHERE param = 11) / (count(*) + 1.0) AS param_11,
       count(*) FILTER (WHERE param = 12) / (count(*) + 1.0) AS param_12,
       count(*) FILTER (WHERE param = 13) / (count(*) + 1.0) AS param_13,
       count(*) FILTER (WHERE param = 14) / (count(*) + 1.0) AS param_14,
       count(*) FILTER (WHERE param = 15) / (count(*) + 1.0) AS param_15,
       count(*) FILTER (WHERE param = 16) / (count(*) + 1.0) AS param_16,
       count(*) FILTER (WHERE param = 17) / (count(*) + 1.0) AS param_17,
       count(*) FILTER (WHERE param = 18) / (count(*) + 1.0) AS param_18,
       count(*) FILTER (WHERE param = 19) / (count(*) + 1.0) AS param_19,
       count(*) FILTER (WHERE param = 20) / (count(*) + 1.0) AS param_20,
       count(*) FILTER (WHERE param = 21) / (count(*) + 1.0) AS param_21,
       count(*) FILTER (WHERE param = 22) / (count(*) + 1.0) AS param_22,
       count(*) FILTER (WHERE param = 23) / (count(*) + 1.0) AS param_23,
       count(*) FILTER (WHERE param = 24) / (count(*) + 1.0) AS param_24,
       count(*) FILTER (WHERE param = 25) / (count(*) + 1.0) AS param_25,
       count(*) FILTER (WHERE param = 26) / (count(*) + 1.0) AS param_26,
       count(*) FILTER (WHERE param = 27) / (count(*) + 1.0) AS param_27,
       count(*) FILTER (WHERE param = 28) / (count(*) + 1.0) AS param_28,
       count(*) FILTER (WHERE param = 29) / (count(*) + 1.0) AS param_29,
       count(*) FILTER (WHERE param = 30) / (count(*) + 1.0) AS param_30,
       count(*) FILTER (WHERE param = 31) / (count(*) + 1.0) AS param_31,
       count(*) FILTER (WHERE param = 32) / (count(*) + 1.0) AS param_32,
       count(*) FILTER (WHERE param = 33) / (count(*) + 1.0) AS param_33,
       count(*) FILTER (WHERE param = 34) / (count(*) + 1.0) AS param_34,
       count(*) FILTER (WHERE param = 35) / (count(*) + 1.0) AS param_35,
       count(*) FILTER (WHERE param = 36) / (count(*) + 1.0) AS param_36,
       count(*) FILTER (WHERE param = 37) / (count(*) + 1.0) AS param_37,
       count(*) FILTER (WHERE param = 38) / (count(*) + 1.0) AS param_38,
       count(*) FILTER (WHERE param = 39) / (count(*) + 1.0) AS param_39,
       count(*) FILTER (WHERE param = 40) / (count(*) + 1.0) AS param_40,
       count(*) FILTER (WHERE param = 41) / (count(*) + 1.0) AS param_41,
       count(*) FILTER (WHERE param = 42) / (count(*) + 1.0) AS param_42,
       count(*) FILTER (WHERE param = 43) / (count(*) + 1.0) AS param_43,
       count(*) FILTER (WHERE param = 44) / (count(*) + 1.0) AS param_44,
       count(*) FILTER (WHERE param = 45) / (count(*) + 1.0) AS param_45,
       count(*) FILTER (WHERE param = 46) / (count(*) + 1.0) AS param_46,
       count(*) FILTER (WHERE param = 47) / (count(*) + 1.0) AS param_47,
       count(*) FILTER (WHERE param = 48) / (count(*) + 1.0) AS param_48
FROM h GROUP BY uid
