-- Running points at the end of each year for every dated (link, name) pair.
WITH dated AS (
    SELECT link, name,
           CASE WHEN len(string_split(signup_date, '/')) = 3
                     AND regexp_full_match(split_part(signup_date, '/', 3), '[0-9]+')
                THEN TRY_CAST(split_part(signup_date, '/', 3) AS INTEGER) END AS sy
    FROM profile_snapshot
), pairs AS (
    SELECT link, name, min(sy) AS start FROM dated WHERE sy IS NOT NULL GROUP BY link, name
), years AS (
    SELECT unnest(range((SELECT min(start) FROM pairs), 2026)) AS year
    WHERE (SELECT count(*) FROM pairs) > 0
), per_link_year AS (
    SELECT link, year, sum(points) AS p FROM event_snapshot GROUP BY link, year
)
SELECT y.year::INTEGER AS year, p.link, p.name,
       coalesce((SELECT sum(q.p) FROM per_link_year q
                 WHERE q.link = p.link AND q.year <= y.year), 0)::BIGINT AS cumulative_points_eoy
FROM years y JOIN pairs p ON p.start <= y.year
