-- Per borrower as of 2016-11-01: implied limit, monthly total minus stated limit,
-- and weeks from activation to the oldest history loan.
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
