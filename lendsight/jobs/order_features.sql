-- Per buyer as of 2016-11-01: the whole purchase block, from the per-feature statements.
WITH w AS (
WITH h AS (
    SELECT uid, buy_time, qty,
           coalesce(CASE WHEN price IS NULL OR isnan(price) THEN NULL
                         ELSE TRY_CAST(round_even(pow(5.0, price) - 1, 0) AS BIGINT) END, 0) AS p,
           coalesce(CASE WHEN discount IS NULL OR isnan(discount) THEN NULL
                         ELSE TRY_CAST(round_even(pow(5.0, discount) - 1, 0) AS BIGINT) END, 0) AS d,
           CAST(floor(((DATE '2016-11-01' - buy_time) + 3) / 7.0) AS INTEGER) AS week,
           (year(buy_time) * 12 + month(buy_time)) - (2016 * 12 + 11) + 4 AS slot
    FROM t_order
    WHERE uid IS NOT NULL AND buy_time >= DATE '2016-08-01' AND buy_time < DATE '2016-11-01'
), o AS (SELECT *, greatest(p * qty - d, 0) AS pay, 1.0 / (1 + week) AS weight FROM h)
SELECT uid, sum(weight) AS buy_weight, sum(weight * pay) AS real_buy_weight,
       CAST(sum(pay) AS BIGINT) AS real_pay,
       coalesce(CAST(sum(d) AS DOUBLE) / nullif(CAST(sum(d) + sum(pay) AS DOUBLE), 0), 0.0) AS discount_ratio
FROM o GROUP BY uid
),
m AS (
WITH h AS (
    SELECT uid, buy_time, qty,
           coalesce(CASE WHEN price IS NULL OR isnan(price) THEN NULL
                         ELSE TRY_CAST(round_even(pow(5.0, price) - 1, 0) AS BIGINT) END, 0) AS p,
           coalesce(CASE WHEN discount IS NULL OR isnan(discount) THEN NULL
                         ELSE TRY_CAST(round_even(pow(5.0, discount) - 1, 0) AS BIGINT) END, 0) AS d,
           CAST(floor(((DATE '2016-11-01' - buy_time) + 3) / 7.0) AS INTEGER) AS week,
           (year(buy_time) * 12 + month(buy_time)) - (2016 * 12 + 11) + 4 AS slot
    FROM t_order
    WHERE uid IS NOT NULL AND buy_time >= DATE '2016-08-01' AND buy_time < DATE '2016-11-01'
), o AS (SELECT *, greatest(p * qty - d, 0) AS pay, 1.0 / (1 + week) AS weight FROM h),
m AS (SELECT uid, slot, sum(pay) AS total FROM o GROUP BY uid, slot)
SELECT uid, CAST(min(total) AS BIGINT) AS real_pay_min, CAST(max(total) AS BIGINT) AS real_pay_max,
       CAST(avg(total) AS DOUBLE) AS real_pay_mean, coalesce(stddev_samp(total), 0.0) AS real_pay_std,
       CAST(median(total) AS DOUBLE) AS real_pay_median, CAST(count(*) AS BIGINT) AS real_pay_count
FROM m GROUP BY uid
)
SELECT w.uid, w."buy_weight", w."real_buy_weight", w."real_pay", w."discount_ratio", m."real_pay_min", m."real_pay_max", m."real_pay_mean", m."real_pay_std", m."real_pay_median", m."real_pay_count"
FROM w JOIN m USING (uid)
