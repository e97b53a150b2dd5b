-- Members with events in years before their signup year.
WITH ranked AS (
    SELECT *, row_number() OVER (PARTITION BY link
                                 ORDER BY score DESC, name ASC, signup_date ASC NULLS LAST) AS rn
    FROM profile_snapshot
), members AS (
    SELECT link,
           CASE WHEN len(string_split(signup_date, '/')) = 3
                     AND regexp_full_match(split_part(signup_date, '/', 3), '[0-9]+')
                THEN TRY_CAST(split_part(signup_date, '/', 3) AS INTEGER) END AS signup_year
    FROM ranked WHERE rn = 1
)
SELECT m.link, m.signup_year::INTEGER AS signup_year, count(*)::BIGINT AS early_events,
       min(e.year)::INTEGER AS first_year
FROM members m JOIN event_snapshot e ON e.link = m.link AND e.year < m.signup_year
GROUP BY m.link, m.signup_year
