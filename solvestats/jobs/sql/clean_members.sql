-- One member per link from raw profile fields: counters as numbers, signup
-- date and gender from the sentence, the best row per link kept.
WITH f AS (
    SELECT row_number() OVER () AS rid, *,
           CASE WHEN regexp_replace(coalesce(score_raw, ''), '[^0-9]', '', 'g') = '' THEN 0
                ELSE TRY_CAST(regexp_replace(score_raw, '[^0-9]', '', 'g') AS BIGINT) END AS score,
           CASE WHEN regexp_replace(coalesce(exercises_raw, ''), '[^0-9]', '', 'g') = '' THEN 0
                ELSE TRY_CAST(regexp_replace(exercises_raw, '[^0-9]', '', 'g') AS BIGINT) END AS ex,
           CASE WHEN regexp_replace(coalesce(problems_raw, ''), '[^0-9]', '', 'g') = '' THEN 0
                ELSE TRY_CAST(regexp_replace(problems_raw, '[^0-9]', '', 'g') AS BIGINT) END AS pr
    FROM profile_fields
), g AS (
    SELECT rid,
           CASE WHEN regexp_matches(signup_text, 's''est inscrite sur Exerciseur le[\s\p{Z}]*(\p{Nd}{1,2} [\pL\pN_]+ \p{Nd}{4})')
                THEN regexp_extract(signup_text, 's''est inscrite sur Exerciseur le[\s\p{Z}]*(\p{Nd}{1,2} [\pL\pN_]+ \p{Nd}{4})', 1)
                WHEN regexp_matches(signup_text, 's''est inscrit sur Exerciseur le[\s\p{Z}]*(\p{Nd}{1,2} [\pL\pN_]+ \p{Nd}{4})')
                THEN regexp_extract(signup_text, 's''est inscrit sur Exerciseur le[\s\p{Z}]*(\p{Nd}{1,2} [\pL\pN_]+ \p{Nd}{4})', 1)
           END AS ds,
           CASE WHEN regexp_matches(signup_text, 's''est inscrite sur Exerciseur le[\s\p{Z}]*(\p{Nd}{1,2} [\pL\pN_]+ \p{Nd}{4})') THEN 'female'
                WHEN regexp_matches(signup_text, 's''est inscrit sur Exerciseur le[\s\p{Z}]*(\p{Nd}{1,2} [\pL\pN_]+ \p{Nd}{4})') THEN 'male'
                ELSE 'unknown' END AS gender
    FROM f
), parts AS (
    SELECT rid, gender,
           split_part(ds, ' ', 1) AS d,
           CASE lower(split_part(ds, ' ', 2))
               WHEN 'janvier' THEN 1 WHEN 'février' THEN 2 WHEN 'mars' THEN 3 WHEN 'avril' THEN 4
               WHEN 'mai' THEN 5 WHEN 'juin' THEN 6 WHEN 'juillet' THEN 7 WHEN 'août' THEN 8
               WHEN 'septembre' THEN 9 WHEN 'octobre' THEN 10 WHEN 'novembre' THEN 11
               WHEN 'décembre' THEN 12 END AS m,
           split_part(ds, ' ', 3) AS y
    FROM g
), s AS (
    SELECT rid, gender,
           CASE WHEN m IS NOT NULL AND TRY_CAST(y AS INTEGER) >= 1
                THEN TRY_CAST(try_strptime(y || '-' || lpad(m::VARCHAR, 2, '0') || '-' || lpad(d, 2, '0'),
                                           '%Y-%m-%d') AS DATE) END AS signup_date
    FROM parts
)
SELECT f.link, f.name, f.score::BIGINT AS score, f.ex::BIGINT AS exercises_completed,
       f.pr::BIGINT AS problems_solved, s.signup_date, s.gender
FROM f JOIN s USING (rid)
QUALIFY row_number() OVER (PARTITION BY f.link
                           ORDER BY f.score DESC NULLS LAST, f.ex DESC NULLS LAST,
                                    f.pr DESC NULLS LAST, f.name ASC NULLS LAST,
                                    f.signup_text ASC NULLS LAST) = 1
