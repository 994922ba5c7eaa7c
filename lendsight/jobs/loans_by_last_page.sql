-- Loans per page code of the borrower's latest earlier (or simultaneous) click.
WITH l AS (SELECT uid, loan_time, CASE WHEN loan_amount IS NULL OR isnan(loan_amount) THEN NULL ELSE TRY_CAST(round_even(pow(5.0, loan_amount) - 1, 0) AS BIGINT) END AS a FROM t_loan WHERE uid IS NOT NULL AND loan_time IS NOT NULL),
c AS (SELECT uid, click_time, min(pid) AS pid FROM t_click WHERE uid IS NOT NULL AND pid IS NOT NULL GROUP BY ALL)
SELECT c.pid, count(*) AS loans, count(DISTINCT l.uid) AS borrowers, CAST(sum(l.a) AS BIGINT) AS loan_amount
FROM (SELECT * FROM l WHERE a IS NOT NULL) l ASOF LEFT JOIN c ON l.uid = c.uid AND l.loan_time >= c.click_time
GROUP BY c.pid
