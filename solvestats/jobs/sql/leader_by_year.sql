-- Name with the most points each year; ties to the smaller name.
WITH p AS (
    SELECT year, name, sum(points) AS pts FROM event_snapshot
    WHERE name IS NOT NULL GROUP BY year, name
)
SELECT year::INTEGER AS year, name, pts::BIGINT AS points_gained
FROM p QUALIFY row_number() OVER (PARTITION BY year ORDER BY pts DESC, name ASC) = 1
