-- Per borrower as of 2016-11-01: active months, month-pair continuity, per-active-month totals.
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
