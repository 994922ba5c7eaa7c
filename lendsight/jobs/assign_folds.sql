-- Fold of each registered user: first 8 hex digits of md5('2019:' || uid), modulo 5.
SELECT uid, CAST(CAST(('0x' || substr(md5('2019:' || CAST(uid AS VARCHAR)), 1, 8)) AS BIGINT) % 5 AS INTEGER) AS fold
FROM t_user
