-- Per table and column: type, rows, non-missing values (NaN counts as missing) and, for
-- numbers, mean, sample deviation, min, exact interpolated quartiles and max.
SELECT 't_user' AS table_name, 'uid' AS column_name, 'bigint' AS data_type, (SELECT count(*) FROM t_user) AS rows, count(v) AS non_null, avg(v) AS mean, stddev_samp(v) AS std, min(v) AS min, quantile_cont(v, 0.25) AS q25, quantile_cont(v, 0.5) AS q50, quantile_cont(v, 0.75) AS q75, max(v) AS max FROM (SELECT CAST("uid" AS DOUBLE) AS v FROM t_user)
UNION ALL
SELECT 't_user' AS table_name, 'age' AS column_name, 'int' AS data_type, (SELECT count(*) FROM t_user) AS rows, count(v) AS non_null, avg(v) AS mean, stddev_samp(v) AS std, min(v) AS min, quantile_cont(v, 0.25) AS q25, quantile_cont(v, 0.5) AS q50, quantile_cont(v, 0.75) AS q75, max(v) AS max FROM (SELECT CAST("age" AS DOUBLE) AS v FROM t_user)
UNION ALL
SELECT 't_user' AS table_name, 'sex' AS column_name, 'int' AS data_type, (SELECT count(*) FROM t_user) AS rows, count(v) AS non_null, avg(v) AS mean, stddev_samp(v) AS std, min(v) AS min, quantile_cont(v, 0.25) AS q25, quantile_cont(v, 0.5) AS q50, quantile_cont(v, 0.75) AS q75, max(v) AS max FROM (SELECT CAST("sex" AS DOUBLE) AS v FROM t_user)
UNION ALL
SELECT 't_user', 'active_date', 'date', (SELECT count(*) FROM t_user), count("active_date"), NULL::DOUBLE, NULL::DOUBLE, NULL::DOUBLE, NULL::DOUBLE, NULL::DOUBLE, NULL::DOUBLE, NULL::DOUBLE FROM t_user
UNION ALL
SELECT 't_user' AS table_name, 'limit' AS column_name, 'double' AS data_type, (SELECT count(*) FROM t_user) AS rows, count(v) AS non_null, avg(v) AS mean, stddev_samp(v) AS std, min(v) AS min, quantile_cont(v, 0.25) AS q25, quantile_cont(v, 0.5) AS q50, quantile_cont(v, 0.75) AS q75, max(v) AS max FROM (SELECT CASE WHEN isnan("limit") THEN NULL ELSE "limit" END AS v FROM t_user)
UNION ALL
SELECT 't_loan' AS table_name, 'uid' AS column_name, 'bigint' AS data_type, (SELECT count(*) FROM t_loan) AS rows, count(v) AS non_null, avg(v) AS mean, stddev_samp(v) AS std, min(v) AS min, quantile_cont(v, 0.25) AS q25, quantile_cont(v, 0.5) AS q50, quantile_cont(v, 0.75) AS q75, max(v) AS max FROM (SELECT CAST("uid" AS DOUBLE) AS v FROM t_loan)
UNION ALL
SELECT 't_loan', 'loan_time', 'timestamp_ntz', (SELECT count(*) FROM t_loan), count("loan_time"), NULL::DOUBLE, NULL::DOUBLE, NULL::DOUBLE, NULL::DOUBLE, NULL::DOUBLE, NULL::DOUBLE, NULL::DOUBLE FROM t_loan
UNION ALL
SELECT 't_loan' AS table_name, 'loan_amount' AS column_name, 'double' AS data_type, (SELECT count(*) FROM t_loan) AS rows, count(v) AS non_null, avg(v) AS mean, stddev_samp(v) AS std, min(v) AS min, quantile_cont(v, 0.25) AS q25, quantile_cont(v, 0.5) AS q50, quantile_cont(v, 0.75) AS q75, max(v) AS max FROM (SELECT CASE WHEN isnan("loan_amount") THEN NULL ELSE "loan_amount" END AS v FROM t_loan)
UNION ALL
SELECT 't_loan' AS table_name, 'plannum' AS column_name, 'int' AS data_type, (SELECT count(*) FROM t_loan) AS rows, count(v) AS non_null, avg(v) AS mean, stddev_samp(v) AS std, min(v) AS min, quantile_cont(v, 0.25) AS q25, quantile_cont(v, 0.5) AS q50, quantile_cont(v, 0.75) AS q75, max(v) AS max FROM (SELECT CAST("plannum" AS DOUBLE) AS v FROM t_loan)
UNION ALL
SELECT 't_click' AS table_name, 'uid' AS column_name, 'bigint' AS data_type, (SELECT count(*) FROM t_click) AS rows, count(v) AS non_null, avg(v) AS mean, stddev_samp(v) AS std, min(v) AS min, quantile_cont(v, 0.25) AS q25, quantile_cont(v, 0.5) AS q50, quantile_cont(v, 0.75) AS q75, max(v) AS max FROM (SELECT CAST("uid" AS DOUBLE) AS v FROM t_click)
UNION ALL
SELECT 't_click', 'click_time', 'timestamp_ntz', (SELECT count(*) FROM t_click), count("click_time"), NULL::DOUBLE, NULL::DOUBLE, NULL::DOUBLE, NULL::DOUBLE, NULL::DOUBLE, NULL::DOUBLE, NULL::DOUBLE FROM t_click
UNION ALL
SELECT 't_click' AS table_name, 'pid' AS column_name, 'int' AS data_type, (SELECT count(*) FROM t_click) AS rows, count(v) AS non_null, avg(v) AS mean, stddev_samp(v) AS std, min(v) AS min, quantile_cont(v, 0.25) AS q25, quantile_cont(v, 0.5) AS q50, quantile_cont(v, 0.75) AS q75, max(v) AS max FROM (SELECT CAST("pid" AS DOUBLE) AS v FROM t_click)
UNION ALL
SELECT 't_click' AS table_name, 'param' AS column_name, 'int' AS data_type, (SELECT count(*) FROM t_click) AS rows, count(v) AS non_null, avg(v) AS mean, stddev_samp(v) AS std, min(v) AS min, quantile_cont(v, 0.25) AS q25, quantile_cont(v, 0.5) AS q50, quantile_cont(v, 0.75) AS q75, max(v) AS max FROM (SELECT CAST("param" AS DOUBLE) AS v FROM t_click)
UNION ALL
SELECT 't_order' AS table_name, 'uid' AS column_name, 'bigint' AS data_type, (SELECT count(*) FROM t_order) AS rows, count(v) AS non_null, avg(v) AS mean, stddev_samp(v) AS std, min(v) AS min, quantile_cont(v, 0.25) AS q25, quantile_cont(v, 0.5) AS q50, quantile_cont(v, 0.75) AS q75, max(v) AS max FROM (SELECT CAST("uid" AS DOUBLE) AS v FROM t_order)
UNION ALL
SELECT 't_order', 'buy_time', 'date', (SELECT count(*) FROM t_order), count("buy_time"), NULL::DOUBLE, NULL::DOUBLE, NULL::DOUBLE, NULL::DOUBLE, NULL::DOUBLE, NULL::DOUBLE, NULL::DOUBLE FROM t_order
UNION ALL
SELECT 't_order' AS table_name, 'price' AS column_name, 'double' AS data_type, (SELECT count(*) FROM t_order) AS rows, count(v) AS non_null, avg(v) AS mean, stddev_samp(v) AS std, min(v) AS min, quantile_cont(v, 0.25) AS q25, quantile_cont(v, 0.5) AS q50, quantile_cont(v, 0.75) AS q75, max(v) AS max FROM (SELECT CASE WHEN isnan("price") THEN NULL ELSE "price" END AS v FROM t_order)
UNION ALL
SELECT 't_order' AS table_name, 'qty' AS column_name, 'int' AS data_type, (SELECT count(*) FROM t_order) AS rows, count(v) AS non_null, avg(v) AS mean, stddev_samp(v) AS std, min(v) AS min, quantile_cont(v, 0.25) AS q25, quantile_cont(v, 0.5) AS q50, quantile_cont(v, 0.75) AS q75, max(v) AS max FROM (SELECT CAST("qty" AS DOUBLE) AS v FROM t_order)
UNION ALL
SELECT 't_order' AS table_name, 'cate_id' AS column_name, 'int' AS data_type, (SELECT count(*) FROM t_order) AS rows, count(v) AS non_null, avg(v) AS mean, stddev_samp(v) AS std, min(v) AS min, quantile_cont(v, 0.25) AS q25, quantile_cont(v, 0.5) AS q50, quantile_cont(v, 0.75) AS q75, max(v) AS max FROM (SELECT CAST("cate_id" AS DOUBLE) AS v FROM t_order)
UNION ALL
SELECT 't_order' AS table_name, 'discount' AS column_name, 'double' AS data_type, (SELECT count(*) FROM t_order) AS rows, count(v) AS non_null, avg(v) AS mean, stddev_samp(v) AS std, min(v) AS min, quantile_cont(v, 0.25) AS q25, quantile_cont(v, 0.5) AS q50, quantile_cont(v, 0.75) AS q75, max(v) AS max FROM (SELECT CASE WHEN isnan("discount") THEN NULL ELSE "discount" END AS v FROM t_order)
UNION ALL
SELECT 't_loan_sum' AS table_name, 'uid' AS column_name, 'bigint' AS data_type, (SELECT count(*) FROM t_loan_sum) AS rows, count(v) AS non_null, avg(v) AS mean, stddev_samp(v) AS std, min(v) AS min, quantile_cont(v, 0.25) AS q25, quantile_cont(v, 0.5) AS q50, quantile_cont(v, 0.75) AS q75, max(v) AS max FROM (SELECT CAST("uid" AS DOUBLE) AS v FROM t_loan_sum)
UNION ALL
SELECT 't_loan_sum' AS table_name, 'month' AS column_name, 'int' AS data_type, (SELECT count(*) FROM t_loan_sum) AS rows, count(v) AS non_null, avg(v) AS mean, stddev_samp(v) AS std, min(v) AS min, quantile_cont(v, 0.25) AS q25, quantile_cont(v, 0.5) AS q50, quantile_cont(v, 0.75) AS q75, max(v) AS max FROM (SELECT CAST("month" AS DOUBLE) AS v FROM t_loan_sum)
UNION ALL
SELECT 't_loan_sum' AS table_name, 'loan_sum' AS column_name, 'double' AS data_type, (SELECT count(*) FROM t_loan_sum) AS rows, count(v) AS non_null, avg(v) AS mean, stddev_samp(v) AS std, min(v) AS min, quantile_cont(v, 0.25) AS q25, quantile_cont(v, 0.5) AS q50, quantile_cont(v, 0.75) AS q75, max(v) AS max FROM (SELECT CASE WHEN isnan("loan_sum") THEN NULL ELSE "loan_sum" END AS v FROM t_loan_sum)
