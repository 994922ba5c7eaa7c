-- Final table of the purchase stream: lines and net payment per user and calendar month.
SELECT uid, CAST(date_trunc('month', buy_time) AS DATE) AS month, CAST(count(*) AS BIGINT) AS lines,
       CAST(sum(greatest(coalesce(CASE WHEN price IS NULL OR isnan(price) THEN NULL ELSE TRY_CAST(round_even(pow(5.0, price) - 1, 0) AS BIGINT) END, 0) * qty - coalesce(CASE WHEN discount IS NULL OR isnan(discount) THEN NULL ELSE TRY_CAST(round_even(pow(5.0, discount) - 1, 0) AS BIGINT) END, 0), 0)) AS BIGINT) AS real_pay
FROM t_order WHERE uid IS NOT NULL AND buy_time IS NOT NULL GROUP BY 1, 2
