-- Every saved event with its member's gender, 'unknown' when no member has the link.
WITH ranked AS (
    SELECT *, row_number() OVER (PARTITION BY link
                                 ORDER BY score DESC, name ASC, signup_date ASC NULLS LAST) AS rn
    FROM profile_snapshot
), members AS (SELECT link, gender FROM ranked WHERE rn = 1)
SELECT e.name, e.link, e.event_dt, e.year::INTEGER AS year, e.points::BIGINT AS points,
       e.event_type, coalesce(m.gender, 'unknown') AS gender
FROM event_snapshot e LEFT JOIN members m ON m.link = e.link
