-- Top three names per year by points, no shared ranks.
WITH p AS (
    SELECT year, name, sum(points) AS pts FROM event_snapshot
    WHERE name IS NOT NULL GROUP BY year, name
), r AS (
    SELECT *, row_number() OVER (PARTITION BY year ORDER BY pts DESC, name ASC) AS rk FROM p
)
SELECT year::INTEGER AS year, name, pts::BIGINT AS points_gained, rk::INTEGER AS rank
FROM r WHERE rk <= 3
