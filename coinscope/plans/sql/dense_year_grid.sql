-- Every investor-profile series on every year 2015..2025.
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
)
SELECT survey, geo, dimension, segment, year, share FROM dense
