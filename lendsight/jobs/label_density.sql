-- Gaussian kernel density of masked November totals on 100 grid points, Scott's bandwidth.
WITH v AS (SELECT loan_sum AS v FROM t_loan_sum WHERE loan_sum IS NOT NULL AND isfinite(loan_sum)),
s AS (SELECT min(v) AS mn, max(v) AS mx, count(*) AS n, stddev_samp(v) AS sd,
             stddev_samp(v) * pow(count(*), -0.2) AS h FROM v),
g AS (SELECT CAST(range AS INTEGER) AS point, mn + range * (mx - mn) / 99 AS x FROM range(100), s
      WHERE s.n >= 2 AND s.sd > 0)
SELECT g.point, g.x, sum(exp(-0.5 * pow((g.x - v.v) / s.h, 2)) / sqrt(2 * pi())) / (s.n * s.h) AS density
FROM g, v, s GROUP BY g.point, g.x, s.n, s.h
