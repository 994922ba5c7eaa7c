-- Purchase lines per product category, whole purchase log.
SELECT cate_id, CAST(count(*) AS BIGINT) AS lines FROM t_order WHERE cate_id IS NOT NULL GROUP BY cate_id
