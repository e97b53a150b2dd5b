-- Members of each signup year active in each year up to 2025.
WITH ranked AS (
    SELECT *, row_number() OVER (PARTITION BY link
                                 ORDER BY score DESC, name ASC, signup_date ASC NULLS LAST) AS rn
    FROM profile_snapshot
), members AS (
    SELECT link, country_id,
           CASE WHEN len(string_split(signup_date, '/')) = 3
                     AND regexp_full_match(split_part(signup_date, '/', 3), '[0-9]+')
                THEN TRY_CAST(split_part(signup_date, '/', 3) AS INTEGER) END AS signup_year
    FROM ranked WHERE rn = 1
), grid AS (
    SELECT signup_year, unnest(range(signup_year, 2026)) AS year, count(*) AS members
    FROM members WHERE signup_year <= 2025 GROUP BY signup_year
), active AS (
    SELECT m.signup_year, e.year, count(DISTINCT e.link) AS n, sum(e.points) AS points
    FROM members m JOIN event_snapshot e ON e.link = m.link AND e.year >= m.signup_year GROUP BY 1, 2
)
SELECT g.signup_year::INTEGER, g.year::INTEGER, (g.year - g.signup_year)::INTEGER, g.members::BIGINT,
       coalesce(a.n, 0)::BIGINT, (100.0 * coalesce(a.n, 0) / g.members)::DOUBLE, coalesce(a.points, 0)::BIGINT
FROM grid g LEFT JOIN active a ON a.signup_year = g.signup_year AND a.year = g.year
