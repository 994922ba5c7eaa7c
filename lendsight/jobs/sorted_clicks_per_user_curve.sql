-- Clicks per user in ascending order with ranks.
SELECT CAST(row_number() OVER (ORDER BY clicks) AS BIGINT) AS rank, clicks FROM (
  SELECT CAST(count(*) AS BIGINT) AS clicks FROM t_click WHERE uid IS NOT NULL GROUP BY uid)
