-- The five users with the most clicks; equal counts by smaller uid.
SELECT CAST(row_number() OVER (ORDER BY clicks DESC, uid) AS INTEGER) AS rank, uid, clicks FROM (
  SELECT uid, CAST(count(*) AS BIGINT) AS clicks FROM t_click WHERE uid IS NOT NULL GROUP BY uid)
ORDER BY rank LIMIT 5
