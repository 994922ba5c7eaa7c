-- Accepted purchase lines: uid and day present; price and discount decoded (0 if not decodable).
WITH o AS (SELECT uid, buy_time, qty, cate_id, coalesce(CASE WHEN price IS NULL OR isnan(price) THEN NULL ELSE TRY_CAST(round_even(pow(5.0, price) - 1, 0) AS BIGINT) END, 0) AS price,
                  coalesce(CASE WHEN discount IS NULL OR isnan(discount) THEN NULL ELSE TRY_CAST(round_even(pow(5.0, discount) - 1, 0) AS BIGINT) END, 0) AS discount
           FROM t_order WHERE uid IS NOT NULL AND buy_time IS NOT NULL)
SELECT uid, buy_time, price, qty, cate_id, discount, greatest(price * qty - discount, 0) AS real_pay FROM o
