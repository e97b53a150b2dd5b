-- Long-form yearly metrics per gender, every event kept ('unknown' when undated or absent).
WITH ranked AS (
    SELECT *, row_number() OVER (PARTITION BY link
                                 ORDER BY score DESC, name ASC, signup_date ASC NULLS LAST) AS rn
    FROM profile_snapshot
), dated AS (
    SELECT * FROM (
        SELECT link, gender,
               CASE WHEN len(string_split(signup_date, '/')) = 3
                         AND regexp_full_match(split_part(signup_date, '/', 3), '[0-9]+')
                    THEN TRY_CAST(split_part(signup_date, '/', 3) AS INTEGER) END AS sy
        FROM ranked WHERE rn = 1
    ) WHERE sy IS NOT NULL
), genders AS (
    SELECT DISTINCT gender FROM dated UNION SELECT 'unknown'
), b AS (
    SELECT least(coalesce((SELECT min(sy) FROM dated), (SELECT min(year) FROM event_snapshot)),
                 coalesce((SELECT min(year) FROM event_snapshot), (SELECT min(sy) FROM dated))) AS lo,
           greatest(coalesce((SELECT max(sy) FROM dated), (SELECT max(year) FROM event_snapshot)),
                    coalesce((SELECT max(year) FROM event_snapshot), (SELECT max(sy) FROM dated))) AS hi
    WHERE (SELECT count(*) FROM dated) > 0 OR (SELECT count(*) FROM event_snapshot) > 0
), grid AS (
    SELECT y.year, g.gender
    FROM (SELECT unnest(range(lo, hi + 1)) AS year FROM b) y, genders g
), s AS (
    SELECT sy AS year, gender, count(*) AS n FROM dated GROUP BY 1, 2
), ev AS (
    SELECT e.year, coalesce(d.gender, 'unknown') AS gender, sum(e.points) AS p,
           count(*) FILTER (WHERE e.event_type = 'exercise') AS ex,
           count(*) FILTER (WHERE e.event_type = 'problem') AS pr
    FROM event_snapshot e LEFT JOIN dated d ON d.link = e.link GROUP BY 1, 2
), c AS (
    SELECT g.year, g.gender,
           coalesce(s.n, 0) AS n, coalesce(ev.p, 0) AS p,
           coalesce(ev.ex, 0) AS ex, coalesce(ev.pr, 0) AS pr
    FROM grid g
    LEFT JOIN s ON s.year = g.year AND s.gender = g.gender
    LEFT JOIN ev ON ev.year = g.year AND ev.gender = g.gender
), w AS (
    SELECT *, sum(n) OVER k AS cn, sum(p) OVER k AS cp, sum(ex) OVER k AS cex, sum(pr) OVER k AS cpr
    FROM c WINDOW k AS (PARTITION BY gender ORDER BY year
                        ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
), long AS (
    SELECT year, gender, 'signups_per_year' AS metric, n AS value FROM w
    UNION ALL SELECT year, gender, 'cumulative_accounts_eoy', cn FROM w
    UNION ALL SELECT year, gender, 'points_gained_per_year', p FROM w WHERE (SELECT count(*) FROM event_snapshot) > 0
    UNION ALL SELECT year, gender, 'cumulative_points_eoy', cp FROM w WHERE (SELECT count(*) FROM event_snapshot) > 0
    UNION ALL SELECT year, gender, 'exercises_completed_per_year', ex FROM w WHERE (SELECT count(*) FROM event_snapshot) > 0
    UNION ALL SELECT year, gender, 'cumulative_exercises_eoy', cex FROM w WHERE (SELECT count(*) FROM event_snapshot) > 0
    UNION ALL SELECT year, gender, 'problems_solved_per_year', pr FROM w WHERE (SELECT count(*) FROM event_snapshot) > 0
    UNION ALL SELECT year, gender, 'cumulative_problems_eoy', cpr FROM w WHERE (SELECT count(*) FROM event_snapshot) > 0
)
SELECT year::INTEGER AS year, gender, metric, value::BIGINT AS value FROM long
