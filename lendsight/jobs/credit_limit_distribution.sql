-- Users per decoded credit limit, with the running total over ascending limits.
WITH u AS (SELECT "limit" AS l, CASE WHEN "limit" IS NULL OR isnan("limit") THEN NULL ELSE TRY_CAST(round_even(pow(5.0, "limit") - 1, 0) AS BIGINT) END AS credit_limit FROM t_user),
g AS (SELECT credit_limit, min(l) AS masked_limit, count(*) AS users FROM u WHERE credit_limit IS NOT NULL GROUP BY 1)
SELECT credit_limit, masked_limit, users, users / sum(users) OVER () AS share,
       CAST(sum(users) OVER (ORDER BY credit_limit) AS BIGINT) AS users_up_to
FROM g
