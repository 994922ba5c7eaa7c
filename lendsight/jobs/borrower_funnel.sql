-- Per calendar month: clickers, buyers, borrowers and their overlaps with borrowers.
WITH c AS (SELECT DISTINCT CAST(date_trunc('month', click_time) AS DATE) AS month, uid FROM t_click WHERE uid IS NOT NULL AND click_time IS NOT NULL),
b AS (SELECT DISTINCT CAST(date_trunc('month', buy_time) AS DATE) AS month, uid FROM t_order WHERE uid IS NOT NULL AND buy_time IS NOT NULL),
l AS (SELECT DISTINCT CAST(date_trunc('month', loan_time) AS DATE) AS month, uid FROM t_loan WHERE uid IS NOT NULL AND loan_time IS NOT NULL),
m AS (SELECT month FROM c UNION SELECT month FROM b UNION SELECT month FROM l)
SELECT m.month,
       (SELECT count(*) FROM c WHERE c.month = m.month) AS clickers,
       (SELECT count(*) FROM b WHERE b.month = m.month) AS buyers,
       (SELECT count(*) FROM l WHERE l.month = m.month) AS borrowers,
       (SELECT count(*) FROM c JOIN l ON c.uid = l.uid AND c.month = l.month WHERE c.month = m.month) AS clickers_borrowing,
       (SELECT count(*) FROM b JOIN l ON b.uid = l.uid AND b.month = l.month WHERE b.month = m.month) AS buyers_borrowing
FROM m
