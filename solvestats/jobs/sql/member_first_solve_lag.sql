-- Years from signup to the first solved task, per signup year.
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
), first AS (
    SELECT m.link, m.signup_year, min(e.year) - m.signup_year AS lag
    FROM members m LEFT JOIN event_snapshot e ON e.link = m.link AND e.year >= m.signup_year
    WHERE m.signup_year IS NOT NULL GROUP BY 1, 2
)
SELECT signup_year::INTEGER, count(*)::BIGINT, count(lag)::BIGINT, min(lag)::INTEGER, max(lag)::INTEGER,
       avg(lag)::DOUBLE, median(lag)::DOUBLE
FROM first GROUP BY 1
