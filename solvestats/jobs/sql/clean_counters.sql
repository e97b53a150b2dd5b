-- Score and counters as numbers: ASCII digits only; none gives 0; overflow gives null.
SELECT link,
       CASE WHEN regexp_replace(coalesce(score_raw, ''), '[^0-9]', '', 'g') = '' THEN 0
            ELSE TRY_CAST(regexp_replace(score_raw, '[^0-9]', '', 'g') AS BIGINT) END::BIGINT AS score,
       CASE WHEN regexp_replace(coalesce(exercises_raw, ''), '[^0-9]', '', 'g') = '' THEN 0
            ELSE TRY_CAST(regexp_replace(exercises_raw, '[^0-9]', '', 'g') AS BIGINT) END::BIGINT
           AS exercises_completed,
       CASE WHEN regexp_replace(coalesce(problems_raw, ''), '[^0-9]', '', 'g') = '' THEN 0
            ELSE TRY_CAST(regexp_replace(problems_raw, '[^0-9]', '', 'g') AS BIGINT) END::BIGINT
           AS problems_solved
FROM profile_fields
