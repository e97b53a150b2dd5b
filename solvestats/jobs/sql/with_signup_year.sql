-- Signup year read from the saved MM/DD/YYYY text.
SELECT link, signup_date,
       CASE WHEN len(string_split(signup_date, '/')) = 3
                 AND regexp_full_match(split_part(signup_date, '/', 3), '[0-9]+')
            THEN TRY_CAST(split_part(signup_date, '/', 3) AS INTEGER) END AS signup_year
FROM profile_snapshot
