-- The five users with the most loans; equal counts by smaller uid.
SELECT CAST(row_number() OVER (ORDER BY loans DESC, uid) AS INTEGER) AS rank, uid, loans FROM (
  SELECT uid, CAST(count(*) AS BIGINT) AS loans FROM t_loan WHERE uid IS NOT NULL GROUP BY uid)
ORDER BY rank LIMIT 5
