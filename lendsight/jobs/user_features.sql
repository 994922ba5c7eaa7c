-- Per registered user as of 2016-11-01: age, decoded limit, days and weeks since activation, sex flags.
SELECT uid, age,
       CASE WHEN "limit" IS NULL OR isnan("limit") THEN NULL
            ELSE TRY_CAST(round_even(pow(5.0, "limit") - 1, 0) AS BIGINT) END AS "limit",
       CAST(DATE '2016-11-01' - active_date AS INTEGER) AS day,
       CAST(floor(((DATE '2016-11-01' - active_date) + 3) / 7.0) AS INTEGER) AS week,
       CASE WHEN sex = 1 THEN 1 ELSE 0 END AS sex_1, CASE WHEN sex = 2 THEN 1 ELSE 0 END AS sex_2
FROM t_user
