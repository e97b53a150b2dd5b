-- Per member country and year: count, quartiles, mean and maximum of running points.
WITH cum AS (
    WITH dated AS (
        SELECT link, name,
               CASE WHEN len(string_split(signup_date, '/')) = 3
                         AND regexp_full_match(split_part(signup_date, '/', 3), '[0-9]+')
                    THEN TRY_CAST(split_part(signup_date, '/', 3) AS INTEGER) END AS sy
        FROM profile_snapshot
    ), pairs AS (
        SELECT link, name, min(sy) AS start FROM dated WHERE sy IS NOT NULL GROUP BY link, name
    ), years AS (
        SELECT unnest(range((SELECT min(start) FROM pairs), 2026)) AS year
        WHERE (SELECT count(*) FROM pairs) > 0
    ), per_link_year AS (
        SELECT link, year, sum(points) AS p FROM event_snapshot GROUP BY link, year
    )
    SELECT y.year::INTEGER AS year, p.link, p.name,
           coalesce((SELECT sum(q.p) FROM per_link_year q
                     WHERE q.link = p.link AND q.year <= y.year), 0)::BIGINT AS cumulative_points_eoy
    FROM years y JOIN pairs p ON p.start <= y.year
), ranked AS (
    SELECT *, row_number() OVER (PARTITION BY link
                                 ORDER BY score DESC, name ASC, signup_date ASC NULLS LAST) AS rn
    FROM profile_snapshot
), m AS (SELECT link, country_id FROM ranked WHERE rn = 1)
SELECT m.country_id::BIGINT AS country_id, c.year::INTEGER AS year, count(*)::BIGINT AS members,
       quantile_cont(c.cumulative_points_eoy::DOUBLE, 0.25) AS q1,
       quantile_cont(c.cumulative_points_eoy::DOUBLE, 0.5) AS median,
       quantile_cont(c.cumulative_points_eoy::DOUBLE, 0.75) AS q3,
       avg(c.cumulative_points_eoy::DOUBLE) AS mean,
       max(c.cumulative_points_eoy)::BIGINT AS max_points
FROM cum c JOIN m ON m.link = c.link
GROUP BY m.country_id, c.year
