-- Accepted users: uid present and occurring once; limit decoded.
SELECT uid, age, sex, active_date, CASE WHEN "limit" IS NULL OR isnan("limit") THEN NULL ELSE TRY_CAST(round_even(pow(5.0, "limit") - 1, 0) AS BIGINT) END AS "limit"
FROM t_user WHERE uid IN (SELECT uid FROM t_user WHERE uid IS NOT NULL GROUP BY uid HAVING count(*) = 1)
