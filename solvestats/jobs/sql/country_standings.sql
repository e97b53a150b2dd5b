-- Each country's place by points per year, and its place the year before.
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
), totals AS (
    SELECT e.year, m.country_id, sum(e.points) AS points, count(DISTINCT e.link) AS active
    FROM event_snapshot e JOIN members m ON m.link = e.link GROUP BY 1, 2
), placed AS (
    SELECT *, row_number() OVER (PARTITION BY year ORDER BY points DESC, country_id) AS place FROM totals
)
SELECT p.year::INTEGER, p.country_id, c.country_name, p.points::BIGINT, p.active::BIGINT, p.place::INTEGER, b.place::INTEGER
FROM placed p LEFT JOIN placed b ON b.country_id = p.country_id AND b.year = p.year - 1
LEFT JOIN countries c ON c.country_id = p.country_id
