WITH h AS (
  SELECT cutoff, uid, pid, param FROM t_click
  JOIN (VALUES (DATE '2016-11-01'), (DATE '2016-12-01')) c(cutoff)
    ON click_time >= cutoff - INTERVAL 3 MONTH AND click_time < cutoff
  WHERE uid IS NOT NULL),
seen AS (SELECT cutoff, uid, 0 AS field, pid AS code FROM h UNION ALL SELECT cutoff, uid, 1, param FROM h),
codes AS (
  SELECT field, code, row_number() OVER (ORDER BY field, code) - 1 AS position
  FROM (SELECT DISTINCT field, code FROM seen WHERE cutoff = DATE '2016-11-01' AND code IS NOT NULL)),
users AS (SELECT cutoff, uid, count(*) AS n FROM h GROUP BY ALL),
used AS (SELECT cutoff, uid, position, count(*) AS clicks FROM seen JOIN codes USING (field, code) GROUP BY ALL)
SELECT cutoff, uid, (SELECT count(*) FROM codes)::INTEGER AS size,
  coalesce(list(position::INTEGER ORDER BY position) FILTER (position IS NOT NULL), []) AS positions,
  coalesce(list(clicks / (n + 1) ORDER BY position) FILTER (position IS NOT NULL), []) AS values
FROM users LEFT JOIN used USING (cutoff, uid) GROUP BY cutoff, uid
