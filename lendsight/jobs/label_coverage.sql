-- The November label over all registered users, 0 for those without a label row.
SELECT u.uid, coalesce(l.loan_sum, 0.0) AS loan_sum, CASE WHEN l.uid IS NULL THEN 0 ELSE 1 END AS has_label
FROM t_user u LEFT JOIN t_loan_sum l ON u.uid = l.uid
