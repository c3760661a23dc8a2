-- Trend, yearly season and rest of each month's interest.
WITH clean_interest AS (
  SELECT export_file, term, geo, CAST(strptime(trim(period), '%Y-%m') AS DATE) AS month,
    CASE WHEN trim(token) = '<1' THEN 0.0
         WHEN regexp_full_match(trim(token), '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?')
              AND isfinite(TRY_CAST(trim(token) AS DOUBLE))
         THEN TRY_CAST(trim(token) AS DOUBLE) END AS interest,
    fetched_at
  FROM search_interest
  WHERE regexp_full_match(trim(period), '[0-9]{4}-(0[1-9]|1[0-2])')
),
chosen AS (
  SELECT term, geo, export_file, fetched_at FROM (
    SELECT term, geo, export_file, fetched_at,
           row_number() OVER (PARTITION BY term, geo ORDER BY fetched_at DESC, export_file DESC) AS rn
    FROM (SELECT DISTINCT term, geo, export_file, fetched_at FROM search_interest)
  ) WHERE rn = 1
),
series AS (
  SELECT DISTINCT c.term, c.geo, c.month, c.interest
  FROM clean_interest c JOIN chosen k
    ON c.term = k.term AND c.geo = k.geo AND c.export_file = k.export_file AND c.fetched_at = k.fetched_at
),
vals AS (SELECT term, geo, month, avg(interest) AS v FROM series GROUP BY ALL),
bounds AS (SELECT term, geo, min(month) AS lo, max(month) AS hi FROM vals GROUP BY ALL),
grid AS (
  SELECT b.term, b.geo, CAST(g.m AS DATE) AS month
  FROM bounds b, LATERAL (SELECT unnest(generate_series(b.lo, b.hi, INTERVAL 1 MONTH)) AS m) g
),
j AS (
  SELECT g.term, g.geo, g.month, v.v,
         year(g.month) * 12 + month(g.month) AS t,
         CASE WHEN v.v IS NOT NULL THEN year(g.month) * 12 + month(g.month) END AS kt
  FROM grid g LEFT JOIN vals v ON v.term = g.term AND v.geo = g.geo AND v.month = g.month
),
e AS (
  SELECT *,
    last_value(kt IGNORE NULLS) OVER (PARTITION BY term, geo ORDER BY month ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS pt,
    last_value(v IGNORE NULLS) OVER (PARTITION BY term, geo ORDER BY month ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS pv,
    first_value(kt IGNORE NULLS) OVER (PARTITION BY term, geo ORDER BY month ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS nt,
    first_value(v IGNORE NULLS) OVER (PARTITION BY term, geo ORDER BY month ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS nv
  FROM j
),
s AS (SELECT * FROM (
  SELECT term, geo, month,
    CASE WHEN v IS NOT NULL THEN v
         WHEN pt IS NOT NULL AND nt IS NOT NULL THEN pv + (nv - pv) * (t - pt) / (nt - pt)
         WHEN pt IS NOT NULL THEN pv END AS interest
  FROM e
) WHERE interest IS NOT NULL),
t AS (
  SELECT a.term, a.geo, a.month, any_value(a.interest) AS interest,
    CASE WHEN count(*) = 13 THEN sum(b.interest * CASE WHEN abs(datediff('month', a.month, b.month)) = 6 THEN 0.5 ELSE 1 END) / 12 END AS trend
  FROM s a JOIN s b ON a.term = b.term AND a.geo = b.geo AND abs(datediff('month', a.month, b.month)) <= 6
  GROUP BY a.term, a.geo, a.month
),
f AS (SELECT term, geo, month(month) AS m, avg(interest - trend) AS effect FROM t GROUP BY ALL),
o AS (SELECT term, geo, avg(effect) AS middle FROM f GROUP BY ALL),
n AS (SELECT term, geo, count(*) AS months FROM t GROUP BY ALL),
p AS (
  SELECT t.*, CASE WHEN n.months >= 36 THEN f.effect - o.middle END AS season, t.interest - t.trend AS d
  FROM t JOIN f ON f.term = t.term AND f.geo = t.geo AND f.m = month(t.month)
  JOIN o ON o.term = t.term AND o.geo = t.geo JOIN n ON n.term = t.term AND n.geo = t.geo
),
y AS (
  SELECT term, geo, CASE WHEN max(abs(d)) > 1e-9 THEN greatest(0, 1 - sum((d - season) ** 2) / sum(d * d)) END AS yearly_share
  FROM p WHERE season IS NOT NULL GROUP BY ALL
)
SELECT p.term, p.geo, p.month, p.interest, trend,
  CASE WHEN abs(season) <= 1e-9 THEN 0 ELSE season END AS season,
  CASE WHEN abs(d - season) <= 1e-9 THEN 0 ELSE d - season END AS rest,
  CASE WHEN p.interest = 0 THEN NULL WHEN abs(season / p.interest) <= 1e-9 THEN 0 ELSE season / p.interest END AS season_share,
  CASE WHEN y.yearly_share <= 1e-9 THEN 0 ELSE y.yearly_share END AS yearly_share
FROM p LEFT JOIN y ON y.term = p.term AND y.geo = p.geo
