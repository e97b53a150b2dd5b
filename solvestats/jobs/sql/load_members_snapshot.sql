-- Saved member rows with typed signup date and year.
SELECT name, link, score, exercises_completed, problems_solved,
       CASE WHEN regexp_full_match(signup_date, '[0-9]{2}/[0-9]{2}/[0-9]{4}')
            THEN TRY_CAST(try_strptime(signup_date, '%m/%d/%Y') AS DATE) END AS signup_date,
       CASE WHEN len(string_split(signup_date, '/')) = 3
                 AND regexp_full_match(split_part(signup_date, '/', 3), '[0-9]+')
            THEN TRY_CAST(split_part(signup_date, '/', 3) AS INTEGER) END AS signup_year,
       gender, country_id
FROM profile_snapshot
