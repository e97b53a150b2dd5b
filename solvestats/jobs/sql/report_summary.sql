-- Headline figures: first year of the yearly series, members, dated members, events.
WITH ranked AS (
    SELECT *, row_number() OVER (PARTITION BY link
                                 ORDER BY score DESC, name ASC, signup_date ASC NULLS LAST) AS rn
    FROM profile_snapshot
), typed AS (
    SELECT link, rn,
           CASE WHEN len(string_split(signup_date, '/')) = 3
                     AND regexp_full_match(split_part(signup_date, '/', 3), '[0-9]+')
                THEN TRY_CAST(split_part(signup_date, '/', 3) AS INTEGER) END AS sy
    FROM ranked
)
SELECT CASE WHEN (SELECT count(*) FROM typed WHERE rn = 1) > 0
            THEN least(coalesce((SELECT min(sy) FROM typed WHERE rn = 1), 2026),
                       coalesce((SELECT min(year) FROM event_snapshot),
                                coalesce((SELECT min(sy) FROM typed WHERE rn = 1), 2026)))
       END::INTEGER AS first_year,
       (SELECT count(DISTINCT link) FROM profile_snapshot)::BIGINT AS members,
       (SELECT count(DISTINCT link) FROM typed WHERE sy IS NOT NULL)::BIGINT AS dated_members,
       (SELECT count(*) FROM event_snapshot)::BIGINT AS events
