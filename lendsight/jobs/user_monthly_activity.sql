-- Per user and history month of 2016-11-01: loans, decoded amount, clicks, purchase lines, net payment.
WITH l AS (
    SELECT uid, CAST(date_trunc('month', loan_time) AS DATE) AS month,
           CASE WHEN loan_amount IS NULL OR isnan(loan_amount) THEN NULL
                ELSE TRY_CAST(round_even(pow(5.0, loan_amount) - 1, 0) AS BIGINT) END AS amount
    FROM t_loan WHERE uid IS NOT NULL AND loan_time >= TIMESTAMP '2016-08-01' AND loan_time < TIMESTAMP '2016-11-01'
), c AS (
    SELECT uid, CAST(date_trunc('month', click_time) AS DATE) AS month
    FROM t_click WHERE uid IS NOT NULL AND click_time >= TIMESTAMP '2016-08-01' AND click_time < TIMESTAMP '2016-11-01'
), o AS (
    SELECT uid, CAST(date_trunc('month', buy_time) AS DATE) AS month,
           greatest(coalesce(CASE WHEN price IS NULL OR isnan(price) THEN NULL
                                  ELSE TRY_CAST(round_even(pow(5.0, price) - 1, 0) AS BIGINT) END, 0) * qty
                    - coalesce(CASE WHEN discount IS NULL OR isnan(discount) THEN NULL
                                    ELSE TRY_CAST(round_even(pow(5.0, discount) - 1, 0) AS BIGINT) END, 0), 0) AS pay
    FROM t_order WHERE uid IS NOT NULL AND buy_time >= DATE '2016-08-01' AND buy_time < DATE '2016-11-01'
), allrows AS (
    SELECT uid, month, 1 AS loans, amount AS loan_amount, 0 AS clicks, 0 AS order_lines, 0 AS real_pay
    FROM l WHERE amount IS NOT NULL
    UNION ALL SELECT uid, month, 0, 0, 1, 0, 0 FROM c
    UNION ALL SELECT uid, month, 0, 0, 0, 1, pay FROM o
)
SELECT uid, month, CAST(sum(loans) AS BIGINT) AS loans, CAST(sum(loan_amount) AS BIGINT) AS loan_amount,
       CAST(sum(clicks) AS BIGINT) AS clicks, CAST(sum(order_lines) AS BIGINT) AS order_lines,
       CAST(sum(real_pay) AS BIGINT) AS real_pay
FROM allrows GROUP BY uid, month
