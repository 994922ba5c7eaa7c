-- Exact repeated rows per log (null equals null, NaN equals NaN).
SELECT 't_loan' AS table_name, (SELECT count(*) FROM t_loan) AS rows,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM t_loan)) AS distinct_rows,
       (SELECT count(*) FROM t_loan) - (SELECT count(*) FROM (SELECT DISTINCT * FROM t_loan)) AS repeated_rows
UNION ALL SELECT 't_click', (SELECT count(*) FROM t_click), (SELECT count(*) FROM (SELECT DISTINCT * FROM t_click)),
       (SELECT count(*) FROM t_click) - (SELECT count(*) FROM (SELECT DISTINCT * FROM t_click))
UNION ALL SELECT 't_order', (SELECT count(*) FROM t_order), (SELECT count(*) FROM (SELECT DISTINCT * FROM t_order)),
       (SELECT count(*) FROM t_order) - (SELECT count(*) FROM (SELECT DISTINCT * FROM t_order))
