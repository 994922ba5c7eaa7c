-- User features at the month starts September to December 2016, one row per (cutoff, uid).
WITH c AS (SELECT * FROM (VALUES (DATE '2016-09-01'), (DATE '2016-10-01'), (DATE '2016-11-01'), (DATE '2016-12-01')) v(cutoff))
SELECT c.cutoff, u.uid, u.age,
       CASE WHEN u."limit" IS NULL OR isnan(u."limit") THEN NULL
            ELSE TRY_CAST(round_even(pow(5.0, u."limit") - 1, 0) AS BIGINT) END AS "limit",
       CAST(c.cutoff - u.active_date AS INTEGER) AS day,
       CAST(floor(((c.cutoff - u.active_date) + 3) / 7.0) AS INTEGER) AS week,
       CASE WHEN u.sex = 1 THEN 1 ELSE 0 END AS sex_1, CASE WHEN u.sex = 2 THEN 1 ELSE 0 END AS sex_2
FROM t_user u, c
