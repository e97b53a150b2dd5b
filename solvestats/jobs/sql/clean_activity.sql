-- Typed events from resolution rows: page duplicates removed, valid dates only.
WITH k AS (
    SELECT *, substring(label, 1, 80) AS lk,
           CASE WHEN contains(points_raw, '+')
                THEN coalesce(TRY_CAST(nullif(regexp_extract(points_raw, '[0-9]+'), '') AS BIGINT), 0)
                ELSE 0 END AS pts
    FROM resolution_cells
), kept AS (
    SELECT * FROM k
    QUALIFY row_number() OVER (PARTITION BY link, date_raw, lk, pts
                               ORDER BY pos ASC NULLS LAST, label ASC NULLS LAST) = 1
), m AS (
    SELECT *, regexp_extract(date_raw, '^[\s\p{Z}]*([0-9]{1,2})/([0-9]{1,2})/([0-9]{4}|[0-9]{2})',
                             ['d', 'm', 'y']) AS p
    FROM kept
    WHERE regexp_matches(date_raw, '^[\s\p{Z}]*([0-9]{1,2})/([0-9]{1,2})/([0-9]{4}|[0-9]{2})')
), t AS (
    SELECT *,
           CASE WHEN length(p.y) = 2 THEN 2000 + p.y::INTEGER ELSE p.y::INTEGER END AS yy
    FROM m
), dated AS (
    SELECT *, CASE WHEN yy >= 1 THEN TRY_CAST(try_strptime(
                  lpad(yy::VARCHAR, 4, '0') || '-' || lpad(p.m, 2, '0') || '-' || lpad(p.d, 2, '0'),
                  '%Y-%m-%d') AS DATE) END AS event_date
    FROM t
)
SELECT name, link, event_date, year(event_date)::INTEGER AS year, pts::BIGINT AS points,
       CASE WHEN contains(label, 'Problème #') OR contains(label, 'Problème#')
            THEN 'problem' ELSE 'exercise' END AS event_type
FROM dated WHERE event_date IS NOT NULL
