-- Day of each resolution row ('d/m/yy' or 'd/m/yyyy' at the start); invalid rows dropped.
WITH m AS (
    SELECT link, pos,
           regexp_extract(date_raw, '^[\s\p{Z}]*([0-9]{1,2})/([0-9]{1,2})/([0-9]{4}|[0-9]{2})',
                          ['d', 'm', 'y']) AS p
    FROM resolution_cells
    WHERE regexp_matches(date_raw, '^[\s\p{Z}]*([0-9]{1,2})/([0-9]{1,2})/([0-9]{4}|[0-9]{2})')
), d AS (
    SELECT link, pos,
           CASE WHEN length(p.y) = 2 THEN 2000 + p.y::INTEGER ELSE p.y::INTEGER END AS yy,
           p.m::INTEGER AS mm, p.d::INTEGER AS dd
    FROM m
), t AS (
    SELECT link, pos,
           CASE WHEN yy >= 1 THEN TRY_CAST(try_strptime(
                lpad(yy::VARCHAR, 4, '0') || '-' || lpad(mm::VARCHAR, 2, '0') || '-' ||
                lpad(dd::VARCHAR, 2, '0'), '%Y-%m-%d') AS DATE) END AS event_date
    FROM d
)
SELECT link, pos, event_date, year(event_date)::INTEGER AS year FROM t WHERE event_date IS NOT NULL
