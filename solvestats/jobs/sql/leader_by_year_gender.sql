-- Top name per year and member gender ('unknown' when the link has no member).
WITH ranked AS (
    SELECT *, row_number() OVER (PARTITION BY link
                                 ORDER BY score DESC, name ASC, signup_date ASC NULLS LAST) AS rn
    FROM profile_snapshot
), members AS (SELECT link, gender FROM ranked WHERE rn = 1),
p AS (
    SELECT e.year, coalesce(m.gender, 'unknown') AS gender, e.name, sum(e.points) AS pts
    FROM event_snapshot e LEFT JOIN members m ON m.link = e.link
    WHERE e.name IS NOT NULL AND (SELECT count(*) FROM profile_snapshot) > 0
    GROUP BY 1, 2, 3
)
SELECT year::INTEGER AS year, gender, name, pts::BIGINT AS points_gained
FROM p QUALIFY row_number() OVER (PARTITION BY year, gender ORDER BY pts DESC, name ASC) = 1
