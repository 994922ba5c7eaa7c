-- Per borrower as of 2016-11-01: the whole loan block, from the per-feature statements.
WITH w AS (
WITH h AS (
    SELECT uid, loan_time, plannum,
           CASE WHEN loan_amount IS NULL OR isnan(loan_amount) THEN NULL
                ELSE TRY_CAST(round_even(pow(5.0, loan_amount) - 1, 0) AS BIGINT) END AS amount,
           CAST(floor(epoch(TIMESTAMP '2016-11-01 00:00:00' - loan_time) / 86400) AS INTEGER) AS days,
           (year(loan_time) * 12 + month(loan_time)) - (2016 * 12 + 11) + 4 AS slot
    FROM t_loan
    WHERE uid IS NOT NULL AND loan_time >= TIMESTAMP '2016-08-01 00:00:00'
      AND loan_time < TIMESTAMP '2016-11-01 00:00:00'
), u AS (
    SELECT *, CAST(floor((days + 3) / 7.0) AS INTEGER) AS week,
           1.0 / (1 + CAST(floor((days + 3) / 7.0) AS INTEGER)) AS weight,
           CASE WHEN hour(loan_time) BETWEEN 8 AND 11 THEN 1 WHEN hour(loan_time) BETWEEN 12 AND 15 THEN 2
                WHEN hour(loan_time) BETWEEN 16 AND 19 THEN 3 WHEN hour(loan_time) BETWEEN 20 AND 23 THEN 4
                WHEN hour(loan_time) BETWEEN 4 AND 7 THEN 5 ELSE 6 END AS daypart
    FROM h WHERE plannum > 0 AND amount IS NOT NULL
)
SELECT uid, CAST(sum(amount) AS BIGINT) AS loan_amount, CAST(sum(plannum) AS BIGINT) AS plannum,
       sum(weight) AS distanceTimeWeight, sum(weight * amount) AS loan_weight
FROM u GROUP BY uid
),
r AS (
WITH h AS (
    SELECT uid, loan_time, plannum,
           CASE WHEN loan_amount IS NULL OR isnan(loan_amount) THEN NULL
                ELSE TRY_CAST(round_even(pow(5.0, loan_amount) - 1, 0) AS BIGINT) END AS amount,
           CAST(floor(epoch(TIMESTAMP '2016-11-01 00:00:00' - loan_time) / 86400) AS INTEGER) AS days,
           (year(loan_time) * 12 + month(loan_time)) - (2016 * 12 + 11) + 4 AS slot
    FROM t_loan
    WHERE uid IS NOT NULL AND loan_time >= TIMESTAMP '2016-08-01 00:00:00'
      AND loan_time < TIMESTAMP '2016-11-01 00:00:00'
), u AS (
    SELECT *, CAST(floor((days + 3) / 7.0) AS INTEGER) AS week,
           1.0 / (1 + CAST(floor((days + 3) / 7.0) AS INTEGER)) AS weight,
           CASE WHEN hour(loan_time) BETWEEN 8 AND 11 THEN 1 WHEN hour(loan_time) BETWEEN 12 AND 15 THEN 2
                WHEN hour(loan_time) BETWEEN 16 AND 19 THEN 3 WHEN hour(loan_time) BETWEEN 20 AND 23 THEN 4
                WHEN hour(loan_time) BETWEEN 4 AND 7 THEN 5 ELSE 6 END AS daypart
    FROM h WHERE plannum > 0 AND amount IS NOT NULL
)
SELECT uid, sum(CASE WHEN plannum >= 4 - slot THEN CAST(amount AS DOUBLE) / plannum ELSE 0.0 END) AS repay
FROM u GROUP BY uid
),
a AS (
WITH h AS (
    SELECT uid, loan_time, plannum,
           CASE WHEN loan_amount IS NULL OR isnan(loan_amount) THEN NULL
                ELSE TRY_CAST(round_even(pow(5.0, loan_amount) - 1, 0) AS BIGINT) END AS amount,
           CAST(floor(epoch(TIMESTAMP '2016-11-01 00:00:00' - loan_time) / 86400) AS INTEGER) AS days,
           (year(loan_time) * 12 + month(loan_time)) - (2016 * 12 + 11) + 4 AS slot
    FROM t_loan
    WHERE uid IS NOT NULL AND loan_time >= TIMESTAMP '2016-08-01 00:00:00'
      AND loan_time < TIMESTAMP '2016-11-01 00:00:00'
), u AS (
    SELECT *, CAST(floor((days + 3) / 7.0) AS INTEGER) AS week,
           1.0 / (1 + CAST(floor((days + 3) / 7.0) AS INTEGER)) AS weight,
           CASE WHEN hour(loan_time) BETWEEN 8 AND 11 THEN 1 WHEN hour(loan_time) BETWEEN 12 AND 15 THEN 2
                WHEN hour(loan_time) BETWEEN 16 AND 19 THEN 3 WHEN hour(loan_time) BETWEEN 20 AND 23 THEN 4
                WHEN hour(loan_time) BETWEEN 4 AND 7 THEN 5 ELSE 6 END AS daypart
    FROM h WHERE plannum > 0 AND amount IS NOT NULL
),
g AS (SELECT uid, count(DISTINCT slot) AS act, max(CASE WHEN slot = 1 THEN 1 ELSE 0 END) AS a1,
             max(CASE WHEN slot = 2 THEN 1 ELSE 0 END) AS a2, max(CASE WHEN slot = 3 THEN 1 ELSE 0 END) AS a3,
             sum(plannum) AS pl, sum(amount) AS amt
      FROM u GROUP BY uid)
SELECT uid, CAST(act AS INTEGER) AS active_months,
       CAST(a1 = a2 AS INTEGER) AS loan_continue_m1m2, CAST(a1 = a3 AS INTEGER) AS loan_continue_m1m3,
       CAST(a2 = a3 AS INTEGER) AS loan_continue_m2m3, CAST(a1 + a2 + a3 = 3 AS INTEGER) AS loan_continue_all,
       CAST(pl AS DOUBLE) / act AS per_month_plannum, CAST(amt AS DOUBLE) / act AS per_month_amount
FROM g
),
s AS (
WITH h AS (
    SELECT uid, loan_time, plannum,
           CASE WHEN loan_amount IS NULL OR isnan(loan_amount) THEN NULL
                ELSE TRY_CAST(round_even(pow(5.0, loan_amount) - 1, 0) AS BIGINT) END AS amount,
           CAST(floor(epoch(TIMESTAMP '2016-11-01 00:00:00' - loan_time) / 86400) AS INTEGER) AS days,
           (year(loan_time) * 12 + month(loan_time)) - (2016 * 12 + 11) + 4 AS slot
    FROM t_loan
    WHERE uid IS NOT NULL AND loan_time >= TIMESTAMP '2016-08-01 00:00:00'
      AND loan_time < TIMESTAMP '2016-11-01 00:00:00'
), u AS (
    SELECT *, CAST(floor((days + 3) / 7.0) AS INTEGER) AS week,
           1.0 / (1 + CAST(floor((days + 3) / 7.0) AS INTEGER)) AS weight,
           CASE WHEN hour(loan_time) BETWEEN 8 AND 11 THEN 1 WHEN hour(loan_time) BETWEEN 12 AND 15 THEN 2
                WHEN hour(loan_time) BETWEEN 16 AND 19 THEN 3 WHEN hour(loan_time) BETWEEN 20 AND 23 THEN 4
                WHEN hour(loan_time) BETWEEN 4 AND 7 THEN 5 ELSE 6 END AS daypart
    FROM h WHERE plannum > 0 AND amount IS NOT NULL
),
m AS (SELECT uid, slot, sum(amount) AS total FROM u GROUP BY uid, slot)
SELECT uid, CAST(min(total) AS BIGINT) AS month_min, CAST(avg(total) AS DOUBLE) AS month_mean,
       CAST(max(total) AS BIGINT) AS month_max, coalesce(stddev_samp(total), 0.0) AS month_std,
       CAST(median(total) AS DOUBLE) AS month_median
FROM m GROUP BY uid
),
d AS (
WITH h AS (
    SELECT uid, loan_time, plannum,
           CASE WHEN loan_amount IS NULL OR isnan(loan_amount) THEN NULL
                ELSE TRY_CAST(round_even(pow(5.0, loan_amount) - 1, 0) AS BIGINT) END AS amount,
           CAST(floor(epoch(TIMESTAMP '2016-11-01 00:00:00' - loan_time) / 86400) AS INTEGER) AS days,
           (year(loan_time) * 12 + month(loan_time)) - (2016 * 12 + 11) + 4 AS slot
    FROM t_loan
    WHERE uid IS NOT NULL AND loan_time >= TIMESTAMP '2016-08-01 00:00:00'
      AND loan_time < TIMESTAMP '2016-11-01 00:00:00'
), u AS (
    SELECT *, CAST(floor((days + 3) / 7.0) AS INTEGER) AS week,
           1.0 / (1 + CAST(floor((days + 3) / 7.0) AS INTEGER)) AS weight,
           CASE WHEN hour(loan_time) BETWEEN 8 AND 11 THEN 1 WHEN hour(loan_time) BETWEEN 12 AND 15 THEN 2
                WHEN hour(loan_time) BETWEEN 16 AND 19 THEN 3 WHEN hour(loan_time) BETWEEN 20 AND 23 THEN 4
                WHEN hour(loan_time) BETWEEN 4 AND 7 THEN 5 ELSE 6 END AS daypart
    FROM h WHERE plannum > 0 AND amount IS NOT NULL
)
SELECT uid,
       count(*) FILTER (WHERE daypart = 1) / count(*) AS loan_hour_01,
       count(*) FILTER (WHERE daypart = 2) / count(*) AS loan_hour_02,
       count(*) FILTER (WHERE daypart = 3) / count(*) AS loan_hour_03,
       count(*) FILTER (WHERE daypart = 4) / count(*) AS loan_hour_04,
       count(*) FILTER (WHERE daypart = 5) / count(*) AS loan_hour_05,
       count(*) FILTER (WHERE daypart = 6) / count(*) AS loan_hour_06
FROM u GROUP BY uid
),
c AS (
WITH h AS (
    SELECT uid, loan_time, plannum,
           CASE WHEN loan_amount IS NULL OR isnan(loan_amount) THEN NULL
                ELSE TRY_CAST(round_even(pow(5.0, loan_amount) - 1, 0) AS BIGINT) END AS amount,
           CAST(floor(epoch(TIMESTAMP '2016-11-01 00:00:00' - loan_time) / 86400) AS INTEGER) AS days,
           (year(loan_time) * 12 + month(loan_time)) - (2016 * 12 + 11) + 4 AS slot
    FROM t_loan
    WHERE uid IS NOT NULL AND loan_time >= TIMESTAMP '2016-08-01 00:00:00'
      AND loan_time < TIMESTAMP '2016-11-01 00:00:00'
), u AS (
    SELECT *, CAST(floor((days + 3) / 7.0) AS INTEGER) AS week,
           1.0 / (1 + CAST(floor((days + 3) / 7.0) AS INTEGER)) AS weight,
           CASE WHEN hour(loan_time) BETWEEN 8 AND 11 THEN 1 WHEN hour(loan_time) BETWEEN 12 AND 15 THEN 2
                WHEN hour(loan_time) BETWEEN 16 AND 19 THEN 3 WHEN hour(loan_time) BETWEEN 20 AND 23 THEN 4
                WHEN hour(loan_time) BETWEEN 4 AND 7 THEN 5 ELSE 6 END AS daypart
    FROM h WHERE plannum > 0 AND amount IS NOT NULL
),
g AS (SELECT uid, min(week) AS wmin, max(week) AS wmax, count(*) AS n FROM u GROUP BY uid)
SELECT uid, CAST(wmin AS INTEGER) AS diff_week,
       CASE WHEN n >= 2 THEN (wmax - wmin) / (n - 1.0) ELSE CAST(13 - wmin AS DOUBLE) END AS per_loan_time_interval,
       wmin - CASE WHEN n >= 2 THEN (wmax - wmin) / (n - 1.0) ELSE CAST(13 - wmin AS DOUBLE) END AS exceed_per_interval
FROM g
),
x AS (
WITH h AS (
    SELECT uid, loan_time, plannum,
           CASE WHEN loan_amount IS NULL OR isnan(loan_amount) THEN NULL
                ELSE TRY_CAST(round_even(pow(5.0, loan_amount) - 1, 0) AS BIGINT) END AS amount,
           CAST(floor(epoch(TIMESTAMP '2016-11-01 00:00:00' - loan_time) / 86400) AS INTEGER) AS days,
           (year(loan_time) * 12 + month(loan_time)) - (2016 * 12 + 11) + 4 AS slot
    FROM t_loan
    WHERE uid IS NOT NULL AND loan_time >= TIMESTAMP '2016-08-01 00:00:00'
      AND loan_time < TIMESTAMP '2016-11-01 00:00:00'
), u AS (
    SELECT *, CAST(floor((days + 3) / 7.0) AS INTEGER) AS week,
           1.0 / (1 + CAST(floor((days + 3) / 7.0) AS INTEGER)) AS weight,
           CASE WHEN hour(loan_time) BETWEEN 8 AND 11 THEN 1 WHEN hour(loan_time) BETWEEN 12 AND 15 THEN 2
                WHEN hour(loan_time) BETWEEN 16 AND 19 THEN 3 WHEN hour(loan_time) BETWEEN 20 AND 23 THEN 4
                WHEN hour(loan_time) BETWEEN 4 AND 7 THEN 5 ELSE 6 END AS daypart
    FROM h WHERE plannum > 0 AND amount IS NOT NULL
),
g AS (SELECT uid, max(amount) AS amax, max(week) AS wmax,
             coalesce(sum(amount) FILTER (WHERE slot = 1), 0) AS t1,
             coalesce(sum(amount) FILTER (WHERE slot = 2), 0) AS t2,
             coalesce(sum(amount) FILTER (WHERE slot = 3), 0) AS t3
      FROM u GROUP BY uid),
usr AS (SELECT uid, active_date,
               CASE WHEN "limit" IS NULL OR isnan("limit") THEN NULL
                    ELSE TRY_CAST(round_even(pow(5.0, "limit") - 1, 0) AS BIGINT) END AS lim
        FROM t_user)
SELECT g.uid, CAST(CASE WHEN usr.lim IS NULL THEN g.amax ELSE greatest(usr.lim, g.amax) END AS BIGINT) AS new_limit,
       CAST(CASE WHEN usr.lim IS NULL THEN 0 ELSE t1 - usr.lim END AS BIGINT) AS loan_exceed_m1,
       CAST(CASE WHEN usr.lim IS NULL THEN 0 ELSE t2 - usr.lim END AS BIGINT) AS loan_exceed_m2,
       CAST(CASE WHEN usr.lim IS NULL THEN 0 ELSE t3 - usr.lim END AS BIGINT) AS loan_exceed_m3,
       CAST(coalesce(CAST(floor(((DATE '2016-11-01' - usr.active_date) + 3) / 7.0) AS INTEGER) - g.wmax, 0) AS INTEGER)
           AS active_loan_distance
FROM g LEFT JOIN usr ON g.uid = usr.uid
),
p AS (
WITH h AS (
    SELECT uid, loan_time, plannum,
           CASE WHEN loan_amount IS NULL OR isnan(loan_amount) THEN NULL
                ELSE TRY_CAST(round_even(pow(5.0, loan_amount) - 1, 0) AS BIGINT) END AS amount,
           CAST(floor(epoch(TIMESTAMP '2016-11-01 00:00:00' - loan_time) / 86400) AS INTEGER) AS days,
           (year(loan_time) * 12 + month(loan_time)) - (2016 * 12 + 11) + 4 AS slot
    FROM t_loan
    WHERE uid IS NOT NULL AND loan_time >= TIMESTAMP '2016-08-01 00:00:00'
      AND loan_time < TIMESTAMP '2016-11-01 00:00:00'
), u AS (
    SELECT *, CAST(floor((days + 3) / 7.0) AS INTEGER) AS week,
           1.0 / (1 + CAST(floor((days + 3) / 7.0) AS INTEGER)) AS weight,
           CASE WHEN hour(loan_time) BETWEEN 8 AND 11 THEN 1 WHEN hour(loan_time) BETWEEN 12 AND 15 THEN 2
                WHEN hour(loan_time) BETWEEN 16 AND 19 THEN 3 WHEN hour(loan_time) BETWEEN 20 AND 23 THEN 4
                WHEN hour(loan_time) BETWEEN 4 AND 7 THEN 5 ELSE 6 END AS daypart
    FROM h WHERE plannum > 0 AND amount IS NOT NULL
)
SELECT uid,
       count(*) FILTER (WHERE plannum = 1) / count(*) AS plannum_01,
       count(*) FILTER (WHERE plannum = 3) / count(*) AS plannum_03,
       count(*) FILTER (WHERE plannum = 6) / count(*) AS plannum_06,
       count(*) FILTER (WHERE plannum = 12) / count(*) AS plannum_12,
       CAST(count(*) AS BIGINT) AS plannum_sum
FROM u GROUP BY uid
)
SELECT w.uid, w."loan_amount", w."plannum", w."distanceTimeWeight", w."loan_weight", r."repay", a."active_months", a."loan_continue_m1m2", a."loan_continue_m1m3", a."loan_continue_m2m3", a."loan_continue_all", a."per_month_plannum", a."per_month_amount", s."month_min", s."month_mean", s."month_max", s."month_std", s."month_median", d."loan_hour_01", d."loan_hour_02", d."loan_hour_03", d."loan_hour_04", d."loan_hour_05", d."loan_hour_06", c."diff_week", c."per_loan_time_interval", c."exceed_per_interval", x."new_limit", x."loan_exceed_m1", x."loan_exceed_m2", x."loan_exceed_m3", x."active_loan_distance", p."plannum_01", p."plannum_03", p."plannum_06", p."plannum_12", p."plannum_sum"
FROM w JOIN r USING (uid) JOIN a USING (uid) JOIN s USING (uid) JOIN d USING (uid) JOIN c USING (uid) JOIN x USING (uid) JOIN p USING (uid)
