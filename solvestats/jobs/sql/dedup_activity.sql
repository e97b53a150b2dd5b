-- Resolution rows without page duplicates: one per (link, date text, first 80
-- label characters, points as read), keeping the smallest position.
WITH k AS (
    SELECT *, substring(label, 1, 80) AS lk,
           CASE WHEN contains(points_raw, '+')
                THEN coalesce(TRY_CAST(nullif(regexp_extract(points_raw, '[0-9]+'), '') AS BIGINT), 0)
                ELSE 0 END AS pts
    FROM resolution_cells
)
SELECT link, name, pos, points_raw, date_raw, label FROM k
QUALIFY row_number() OVER (PARTITION BY link, date_raw, lk, pts
                           ORDER BY pos ASC NULLS LAST, label ASC NULLS LAST) = 1
