-- Top three names per country and year; events of links without a member are left out.
WITH ranked AS (
    SELECT *, row_number() OVER (PARTITION BY link
                                 ORDER BY score DESC, name ASC, signup_date ASC NULLS LAST) AS rn
    FROM profile_snapshot
), members AS (SELECT link, country_id FROM ranked WHERE rn = 1),
p AS (
    SELECT m.country_id, e.year, e.name, sum(e.points) AS pts
    FROM event_snapshot e JOIN members m ON m.link = e.link
    WHERE e.name IS NOT NULL
    GROUP BY 1, 2, 3
), r AS (
    SELECT *, row_number() OVER (PARTITION BY country_id, year ORDER BY pts DESC, name ASC) AS rk
    FROM p
)
SELECT country_id::BIGINT AS country_id, year::INTEGER AS year, name,
       pts::BIGINT AS points_gained, rk::INTEGER AS rank
FROM r WHERE rk <= 3
