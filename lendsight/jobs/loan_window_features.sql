-- Per borrower as of 2016-11-01: decoded loan statistics in 13 disjoint look-back bands
-- lo < age_days <= hi (edges 0, 3, 7, 14, ..., 84); empty bands are 0, a single loan has std 0.
WITH h AS (
    SELECT uid, plannum,
           CASE WHEN loan_amount IS NULL OR isnan(loan_amount) THEN NULL
                ELSE TRY_CAST(round_even(pow(5.0, loan_amount) - 1, 0) AS BIGINT) END AS amount,
           CAST(floor(epoch(TIMESTAMP '2016-11-01 00:00:00' - loan_time) / 86400) AS INTEGER) AS days
    FROM t_loan
    WHERE uid IS NOT NULL AND loan_time >= TIMESTAMP '2016-08-01 00:00:00' AND loan_time < TIMESTAMP '2016-11-01 00:00:00'
), u AS (SELECT uid, amount, CASE WHEN days > 0 AND days <= 3 THEN 3 WHEN days > 3 AND days <= 7 THEN 7 WHEN days > 7 AND days <= 14 THEN 14 WHEN days > 14 AND days <= 21 THEN 21 WHEN days > 21 AND days <= 28 THEN 28 WHEN days > 28 AND days <= 35 THEN 35 WHEN days > 35 AND days <= 42 THEN 42 WHEN days > 42 AND days <= 49 THEN 49 WHEN days > 49 AND days <= 56 THEN 56 WHEN days > 56 AND days <= 63 THEN 63 WHEN days > 63 AND days <= 70 THEN 70 WHEN days > 70 AND days <= 77 THEN 77 WHEN days > 77 AND days <= 84 THEN 84 END AS band FROM h WHERE plannum > 0 AND amount IS NOT NULL),
b AS (SELECT uid, band, CAST(min(amount) AS DOUBLE) AS min, CAST(max(amount) AS DOUBLE) AS max,
             CAST(avg(amount) AS DOUBLE) AS mean, coalesce(stddev_samp(amount), 0.0) AS std,
             CAST(count(*) AS DOUBLE) AS count, CAST(sum(amount) AS DOUBLE) AS sum,
             CAST(median(amount) AS DOUBLE) AS median
      FROM u GROUP BY uid, band)
SELECT uid,
       coalesce(max(min) FILTER (WHERE band = 3), 0.0) AS loan_3_min,
       coalesce(max(max) FILTER (WHERE band = 3), 0.0) AS loan_3_max,
       coalesce(max(mean) FILTER (WHERE band = 3), 0.0) AS loan_3_mean,
       coalesce(max(std) FILTER (WHERE band = 3), 0.0) AS loan_3_std,
       coalesce(max(count) FILTER (WHERE band = 3), 0.0) AS loan_3_count,
       coalesce(max(sum) FILTER (WHERE band = 3), 0.0) AS loan_3_sum,
       coalesce(max(median) FILTER (WHERE band = 3), 0.0) AS loan_3_median,
       coalesce(max(min) FILTER (WHERE band = 7), 0.0) AS loan_7_min,
       coalesce(max(max) FILTER (WHERE band = 7), 0.0) AS loan_7_max,
       coalesce(max(mean) FILTER (WHERE band = 7), 0.0) AS loan_7_mean,
       coalesce(max(std) FILTER (WHERE band = 7), 0.0) AS loan_7_std,
       coalesce(max(count) FILTER (WHERE band = 7), 0.0) AS loan_7_count,
       coalesce(max(sum) FILTER (WHERE band = 7), 0.0) AS loan_7_sum,
       coalesce(max(median) FILTER (WHERE band = 7), 0.0) AS loan_7_median,
       coalesce(max(min) FILTER (WHERE band = 14), 0.0) AS loan_14_min,
       coalesce(max(max) FILTER (WHERE band = 14), 0.0) AS loan_14_max,
       coalesce(max(mean) FILTER (WHERE band = 14), 0.0) AS loan_14_mean,
       coalesce(max(std) FILTER (WHERE band = 14), 0.0) AS loan_14_std,
       coalesce(max(count) FILTER (WHERE band = 14), 0.0) AS loan_14_count,
       coalesce(max(sum) FILTER (WHERE band = 14), 0.0) AS loan_14_sum,
       coalesce(max(median) FILTER (WHERE band = 14), 0.0) AS loan_14_median,
       coalesce(max(min) FILTER (WHERE band = 21), 0.0) AS loan_21_min,
       coalesce(max(max) FILTER (WHERE band = 21), 0.0) AS loan_21_max,
       coalesce(max(mean) FILTER (WHERE band = 21), 0.0) AS loan_21_mean,
       coalesce(max(std) FILTER (WHERE band = 21), 0.0) AS loan_21_std,
       coalesce(max(count) FILTER (WHERE band = 21), 0.0) AS loan_21_count,
       coalesce(max(sum) FILTER (WHERE band = 21), 0.0) AS loan_21_sum,
       coalesce(max(median) FILTER (WHERE band = 21), 0.0) AS loan_21_median,
       coalesce(max(min) FILTER (WHERE band = 28), 0.0) AS loan_28_min,
       coalesce(max(max) FILTER (WHERE band = 28), 0.0) AS loan_28_max,
       coalesce(max(mean) FILTER (WHERE band = 28), 0.0) AS loan_28_mean,
       coalesce(max(std) FILTER (WHERE band = 28), 0.0) AS loan_28_std,
       coalesce(max(count) FILTER (WHERE band = 28), 0.0) AS loan_28_count,
       coalesce(max(sum) FILTER (WHERE band = 28), 0.0) AS loan_28_sum,
       coalesce(max(median) FILTER (WHERE band = 28), 0.0) AS loan_28_median,
       coalesce(max(min) FILTER (WHERE band = 35), 0.0) AS loan_35_min,
       coalesce(max(max) FILTER (WHERE band = 35), 0.0) AS loan_35_max,
       coalesce(max(mean) FILTER (WHERE band = 35), 0.0) AS loan_35_mean,
       coalesce(max(std) FILTER (WHERE band = 35), 0.0) AS loan_35_std,
       coalesce(max(count) FILTER (WHERE band = 35), 0.0) AS loan_35_count,
       coalesce(max(sum) FILTER (WHERE band = 35), 0.0) AS loan_35_sum,
       coalesce(max(median) FILTER (WHERE band = 35), 0.0) AS loan_35_median,
       coalesce(max(min) FILTER (WHERE band = 42), 0.0) AS loan_42_min,
       coalesce(max(max) FILTER (WHERE band = 42), 0.0) AS loan_42_max,
       coalesce(max(mean) FILTER (WHERE band = 42), 0.0) AS loan_42_mean,
       coalesce(max(std) FILTER (WHERE band = 42), 0.0) AS loan_42_std,
       coalesce(max(count) FILTER (WHERE band = 42), 0.0) AS loan_42_count,
       coalesce(max(sum) FILTER (WHERE band = 42), 0.0) AS loan_42_sum,
       coalesce(max(median) FILTER (WHERE band = 42), 0.0) AS loan_42_median,
       coalesce(max(min) FILTER (WHERE band = 49), 0.0) AS loan_49_min,
       coalesce(max(max) FILTER (WHERE band = 49), 0.0) AS loan_49_max,
       coalesce(max(mean) FILTER (WHERE band = 49), 0.0) AS loan_49_mean,
       coalesce(max(std) FILTER (WHERE band = 49), 0.0) AS loan_49_std,
       coalesce(max(count) FILTER (WHERE band = 49), 0.0) AS loan_49_count,
       coalesce(max(sum) FILTER (WHERE band = 49), 0.0) AS loan_49_sum,
       coalesce(max(median) FILTER (WHERE band = 49), 0.0) AS loan_49_median,
       coalesce(max(min) FILTER (WHERE band = 56), 0.0) AS loan_56_min,
       coalesce(max(max) FILTER (WHERE band = 56), 0.0) AS loan_56_max,
       coalesce(max(mean) FILTER (WHERE band = 56), 0.0) AS loan_56_mean,
       coalesce(max(std) FILTER (WHERE band = 56), 0.0) AS loan_56_std,
       coalesce(max(count) FILTER (WHERE band = 56), 0.0) AS loan_56_count,
       coalesce(max(sum) FILTER (WHERE band = 56), 0.0) AS loan_56_sum,
       coalesce(max(median) FILTER (WHERE band = 56), 0.0) AS loan_56_median,
       coalesce(max(min) FILTER (WHERE band = 63), 0.0) AS loan_63_min,
       coalesce(max(max) FILTER (WHERE band = 63), 0.0) AS loan_63_max,
       coalesce(max(mean) FILTER (WHERE band = 63), 0.0) AS loan_63_mean,
       coalesce(max(std) FILTER (WHERE band = 63), 0.0) AS loan_63_std,
       coalesce(max(count) FILTER (WHERE band = 63), 0.0) AS loan_63_count,
       coalesce(max(sum) FILTER (WHERE band = 63), 0.0) AS loan_63_sum,
       coalesce(max(median) FILTER (WHERE band = 63), 0.0) AS loan_63_median,
       coalesce(max(min) FILTER (WHERE band = 70), 0.0) AS loan_70_min,
       coalesce(max(max) FILTER (WHERE band = 70), 0.0) AS loan_70_max,
       coalesce(max(mean) FILTER (WHERE band = 70), 0.0) AS loan_70_mean,
       coalesce(max(std) FILTER (WHERE band = 70), 0.0) AS loan_70_std,
       coalesce(max(count) FILTER (WHERE band = 70), 0.0) AS loan_70_count,
       coalesce(max(sum) FILTER (WHERE band = 70), 0.0) AS loan_70_sum,
       coalesce(max(median) FILTER (WHERE band = 70), 0.0) AS loan_70_median,
       coalesce(max(min) FILTER (WHERE band = 77), 0.0) AS loan_77_min,
       coalesce(max(max) FILTER (WHERE band = 77), 0.0) AS loan_77_max,
       coalesce(max(mean) FILTER (WHERE band = 77), 0.0) AS loan_77_mean,
       coalesce(max(std) FILTER (WHERE band = 77), 0.0) AS loan_77_std,
       coalesce(max(count) FILTER (WHERE band = 77), 0.0) AS loan_77_count,
       coalesce(max(sum) FILTER (WHERE band = 77), 0.0) AS loan_77_sum,
       coalesce(max(median) FILTER (WHERE band = 77), 0.0) AS loan_77_median,
       coalesce(max(min) FILTER (WHERE band = 84), 0.0) AS loan_84_min,
       coalesce(max(max) FILTER (WHERE band = 84), 0.0) AS loan_84_max,
       coalesce(max(mean) FILTER (WHERE band = 84), 0.0) AS loan_84_mean,
       coalesce(max(std) FILTER (WHERE band = 84), 0.0) AS loan_84_std,
       coalesce(max(count) FILTER (WHERE band = 84), 0.0) AS loan_84_count,
       coalesce(max(sum) FILTER (WHERE band = 84), 0.0) AS loan_84_sum,
       coalesce(max(median) FILTER (WHERE band = 84), 0.0) AS loan_84_median
FROM b GROUP BY uid
