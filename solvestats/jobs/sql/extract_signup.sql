-- Signup date and grammatical gender from the signup sentence (site 'Exerciseur').
WITH g AS (
    SELECT link,
           CASE WHEN regexp_matches(signup_text, 's''est inscrite sur Exerciseur le[\s\p{Z}]*(\p{Nd}{1,2} [\pL\pN_]+ \p{Nd}{4})')
                THEN regexp_extract(signup_text, 's''est inscrite sur Exerciseur le[\s\p{Z}]*(\p{Nd}{1,2} [\pL\pN_]+ \p{Nd}{4})', 1)
                WHEN regexp_matches(signup_text, 's''est inscrit sur Exerciseur le[\s\p{Z}]*(\p{Nd}{1,2} [\pL\pN_]+ \p{Nd}{4})')
                THEN regexp_extract(signup_text, 's''est inscrit sur Exerciseur le[\s\p{Z}]*(\p{Nd}{1,2} [\pL\pN_]+ \p{Nd}{4})', 1)
           END AS ds,
           CASE WHEN regexp_matches(signup_text, 's''est inscrite sur Exerciseur le[\s\p{Z}]*(\p{Nd}{1,2} [\pL\pN_]+ \p{Nd}{4})') THEN 'female'
                WHEN regexp_matches(signup_text, 's''est inscrit sur Exerciseur le[\s\p{Z}]*(\p{Nd}{1,2} [\pL\pN_]+ \p{Nd}{4})') THEN 'male'
                ELSE 'unknown' END AS gender
    FROM profile_fields
), parts AS (
    SELECT link, gender,
           split_part(ds, ' ', 1) AS d,
           CASE lower(split_part(ds, ' ', 2))
               WHEN 'janvier' THEN 1 WHEN 'février' THEN 2 WHEN 'mars' THEN 3 WHEN 'avril' THEN 4
               WHEN 'mai' THEN 5 WHEN 'juin' THEN 6 WHEN 'juillet' THEN 7 WHEN 'août' THEN 8
               WHEN 'septembre' THEN 9 WHEN 'octobre' THEN 10 WHEN 'novembre' THEN 11
               WHEN 'décembre' THEN 12 END AS m,
           split_part(ds, ' ', 3) AS y
    FROM g
)
SELECT link,
       CASE WHEN m IS NOT NULL AND TRY_CAST(y AS INTEGER) >= 1
            THEN TRY_CAST(try_strptime(y || '-' || lpad(m::VARCHAR, 2, '0') || '-' || lpad(d, 2, '0'),
                                       '%Y-%m-%d') AS DATE) END AS signup_date,
       gender
FROM parts
