-- Top three accounts per year by points, namesakes kept apart.
WITH p AS (
    SELECT year, link, min(name) AS name, sum(points) AS pts FROM event_snapshot GROUP BY year, link
), r AS (
    SELECT *, row_number() OVER (PARTITION BY year ORDER BY pts DESC, link ASC) AS rk FROM p
)
SELECT year::INTEGER AS year, link, name, pts::BIGINT AS points_gained, rk::INTEGER AS rank
FROM r WHERE rk <= 3
