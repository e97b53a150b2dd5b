-- Points (first digit run when the cell has '+') and task type of each resolution row.
SELECT link, pos,
       CASE WHEN contains(points_raw, '+')
            THEN coalesce(TRY_CAST(nullif(regexp_extract(points_raw, '[0-9]+'), '') AS BIGINT), 0)
            ELSE 0 END::BIGINT AS points,
       CASE WHEN contains(label, 'Problème #') OR contains(label, 'Problème#')
            THEN 'problem' ELSE 'exercise' END AS event_type
FROM resolution_cells
