-- Each yearly metric as (metric, year, value) from the first report year to 2025.
WITH ym AS (
    WITH ranked AS (
        SELECT *, row_number() OVER (PARTITION BY link
                                     ORDER BY score DESC, name ASC, signup_date ASC NULLS LAST) AS rn
        FROM profile_snapshot
    ), members AS (
        SELECT CASE WHEN len(string_split(signup_date, '/')) = 3
                         AND regexp_full_match(split_part(signup_date, '/', 3), '[0-9]+')
                    THEN TRY_CAST(split_part(signup_date, '/', 3) AS INTEGER) END AS signup_year
        FROM ranked WHERE rn = 1
    ), b AS (
        SELECT (SELECT count(*) FROM members) AS n,
               (SELECT min(signup_year) FROM members) AS s_lo,
               (SELECT max(signup_year) FROM members) AS s_hi,
               (SELECT min(year) FROM event_snapshot) AS e_lo,
               (SELECT max(year) FROM event_snapshot) AS e_hi
    ), years AS (
        SELECT unnest(range(least(coalesce(s_lo, 2026), coalesce(e_lo, coalesce(s_lo, 2026))),
                            greatest(2026, coalesce(s_hi, 2026), coalesce(e_hi, 2026)) + 1)) AS year
        FROM b WHERE n > 0
    ), s AS (
        SELECT signup_year AS year, count(*) AS n FROM members
        WHERE signup_year IS NOT NULL GROUP BY 1
    ), e AS (
        SELECT year, sum(points) AS p,
               count(*) FILTER (WHERE event_type = 'exercise') AS ex,
               count(*) FILTER (WHERE event_type = 'problem') AS pr
        FROM event_snapshot GROUP BY 1
    ), d AS (
        SELECT y.year, coalesce(s.n, 0) AS n, coalesce(e.p, 0) AS p,
               coalesce(e.ex, 0) AS ex, coalesce(e.pr, 0) AS pr
        FROM years y LEFT JOIN s ON s.year = y.year LEFT JOIN e ON e.year = y.year
    )
    SELECT year::INTEGER AS year,
           n::BIGINT AS signups_per_year,
           (sum(n) OVER w)::BIGINT AS cumulative_accounts_eoy,
           p::BIGINT AS points_gained_per_year,
           (sum(p) OVER w)::BIGINT AS cumulative_points_eoy,
           ex::BIGINT AS exercises_completed_per_year,
           (sum(ex) OVER w)::BIGINT AS cumulative_exercises_eoy,
           pr::BIGINT AS problems_solved_per_year,
           (sum(pr) OVER w)::BIGINT AS cumulative_problems_eoy
    FROM d
    WINDOW w AS (ORDER BY year ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
), long AS (
    SELECT 'signups_per_year' AS metric, year, signups_per_year AS value FROM ym
    UNION ALL SELECT 'cumulative_accounts_eoy' AS metric, year, cumulative_accounts_eoy AS value FROM ym
    UNION ALL SELECT 'points_gained_per_year' AS metric, year, points_gained_per_year AS value FROM ym
    UNION ALL SELECT 'cumulative_points_eoy' AS metric, year, cumulative_points_eoy AS value FROM ym
    UNION ALL SELECT 'exercises_completed_per_year' AS metric, year, exercises_completed_per_year AS value FROM ym
    UNION ALL SELECT 'cumulative_exercises_eoy' AS metric, year, cumulative_exercises_eoy AS value FROM ym
    UNION ALL SELECT 'problems_solved_per_year' AS metric, year, problems_solved_per_year AS value FROM ym
    UNION ALL SELECT 'cumulative_problems_eoy' AS metric, year, cumulative_problems_eoy AS value FROM ym
)
SELECT metric, year::INTEGER AS year, value::BIGINT AS value FROM long
WHERE year >= (SELECT min(year) FROM ym) AND year <= 2025
