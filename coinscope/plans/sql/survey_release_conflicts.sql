-- Series-years published more than once with different values.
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
latest AS (
  SELECT survey, geo, dimension, segment, year, avg(share) AS latest_share FROM (
    SELECT *, max(published_on) OVER (PARTITION BY survey, geo, dimension, segment, year) AS last_day FROM norm
  ) WHERE published_on = last_day GROUP BY ALL
)
SELECT n.survey, n.geo, n.dimension, n.segment, n.year, count(DISTINCT n.published_on) AS releases,
       min(n.share) AS min_share, max(n.share) AS max_share, any_value(l.latest_share) AS latest_share
FROM norm n JOIN latest l USING (survey, geo, dimension, segment, year)
GROUP BY n.survey, n.geo, n.dimension, n.segment, n.year
HAVING count(DISTINCT n.share) >= 2
