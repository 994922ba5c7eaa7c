-- Per borrower as of 2016-11-01: total decoded amount, total instalments,
-- recency-weighted loan count and amount over the three history months.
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
