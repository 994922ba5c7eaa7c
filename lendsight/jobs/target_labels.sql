-- The masked November loan total per borrower, left masked.
SELECT uid, loan_sum AS label FROM t_loan_sum
