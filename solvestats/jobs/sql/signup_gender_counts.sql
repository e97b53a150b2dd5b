-- Members per signup year and gender.
WITH ranked AS (
    SELECT *, row_number() OVER (PARTITION BY link
                                 ORDER BY score DESC, name ASC, signup_date ASC NULLS LAST) AS rn
    FROM profile_snapshot
), members AS (
    SELECT gender,
           CASE WHEN len(string_split(signup_date, '/')) = 3
                     AND regexp_full_match(split_part(signup_date, '/', 3), '[0-9]+')
                THEN TRY_CAST(split_part(signup_date, '/', 3) AS INTEGER) END AS signup_year
    FROM ranked WHERE rn = 1
)
SELECT signup_year::INTEGER AS year, gender, count(*)::BIGINT AS members
FROM members WHERE signup_year IS NOT NULL GROUP BY 1, 2
