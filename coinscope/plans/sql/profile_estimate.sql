-- The dense grid with gaps filled by linear interpolation between known years.
WITH norm AS (
  SELECT survey, geo, dimension, lower(trim(segment)) AS segment, year, share, published_on
  FROM investor_survey
),
yearly AS (
  SELECT survey, geo, dimension, segment, year, avg(share) AS share FROM norm GROUP BY ALL
),
grid AS (
  SELECT s.survey, s.geo, s.dimension, s.segment, CAST(y.year AS INTEGER) AS year
  FROM (SELECT DISTINCT survey, geo, dimension, segment FROM yearly) s
  CROSS JOIN range(2015, 2026) y(year)
),
dense AS (
  SELECT g.survey, g.geo, g.dimension, g.segment, g.year, y.share
  FROM grid g LEFT JOIN yearly y USING (survey, geo, dimension, segment, year)
),
e AS (
  SELECT *,
    last_value(CASE WHEN share IS NOT NULL THEN year END IGNORE NULLS) OVER w1 AS py,
    last_value(share IGNORE NULLS) OVER w1 AS pv,
    first_value(CASE WHEN share IS NOT NULL THEN year END IGNORE NULLS) OVER w2 AS ny,
    first_value(share IGNORE NULLS) OVER w2 AS nv
  FROM dense
  WINDOW w1 AS (PARTITION BY survey, geo, dimension, segment ORDER BY year ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW),
         w2 AS (PARTITION BY survey, geo, dimension, segment ORDER BY year ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING)
)
SELECT survey, geo, dimension, segment, year,
  CASE WHEN share IS NOT NULL THEN share
       WHEN py IS NOT NULL AND ny IS NOT NULL THEN pv + (nv - pv) * (year - py) / (ny - py)
       WHEN py IS NOT NULL THEN pv END AS share
FROM e
