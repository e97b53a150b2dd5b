-- Gap-free yearly metrics per member country (as-of year 2026).
WITH ranked AS (
    SELECT *, row_number() OVER (PARTITION BY link
                                 ORDER BY score DESC, name ASC, signup_date ASC NULLS LAST) AS rn
    FROM profile_snapshot
), members AS (
    SELECT link, country_id,
           CASE WHEN len(string_split(signup_date, '/')) = 3
                     AND regexp_full_match(split_part(signup_date, '/', 3), '[0-9]+')
                THEN TRY_CAST(split_part(signup_date, '/', 3) AS INTEGER) END AS sy
    FROM ranked WHERE rn = 1
), ev AS (
    SELECT m.country_id, e.year, e.points, e.event_type
    FROM event_snapshot e JOIN members m ON m.link = e.link
), mb AS (
    SELECT country_id, min(sy) AS s_lo, max(sy) AS s_hi FROM members GROUP BY country_id
), eb AS (
    SELECT country_id, min(year) AS e_lo, max(year) AS e_hi FROM ev GROUP BY country_id
), years AS (
    SELECT mb.country_id,
           unnest(range(least(coalesce(s_lo, 2026), coalesce(e_lo, coalesce(s_lo, 2026))),
                        greatest(2026, coalesce(s_hi, 2026), coalesce(e_hi, 2026)) + 1)) AS year
    FROM mb LEFT JOIN eb USING (country_id)
), s AS (
    SELECT country_id, sy AS year, count(*) AS n FROM members WHERE sy IS NOT NULL GROUP BY 1, 2
), e AS (
    SELECT country_id, year, sum(points) AS p,
           count(*) FILTER (WHERE event_type = 'exercise') AS ex,
           count(*) FILTER (WHERE event_type = 'problem') AS pr
    FROM ev GROUP BY 1, 2
), d AS (
    SELECT y.country_id, y.year, coalesce(s.n, 0) AS n, coalesce(e.p, 0) AS p,
           coalesce(e.ex, 0) AS ex, coalesce(e.pr, 0) AS pr
    FROM years y
    LEFT JOIN s ON s.country_id = y.country_id AND s.year = y.year
    LEFT JOIN e ON e.country_id = y.country_id AND e.year = y.year
)
SELECT d.country_id::BIGINT AS country_id, c.country_name, d.year::INTEGER AS year,
       n::BIGINT AS signups_per_year, (sum(n) OVER w)::BIGINT AS cumulative_accounts_eoy,
       p::BIGINT AS points_gained_per_year, (sum(p) OVER w)::BIGINT AS cumulative_points_eoy,
       ex::BIGINT AS exercises_completed_per_year, (sum(ex) OVER w)::BIGINT AS cumulative_exercises_eoy,
       pr::BIGINT AS problems_solved_per_year, (sum(pr) OVER w)::BIGINT AS cumulative_problems_eoy
FROM d LEFT JOIN countries c ON c.country_id = d.country_id
WINDOW w AS (PARTITION BY d.country_id ORDER BY d.year
             ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
