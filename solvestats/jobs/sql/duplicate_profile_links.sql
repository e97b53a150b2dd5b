-- Links in two or more member rows, with row and distinct-row counts.
WITH per_row AS (
    SELECT link, count(*) AS n FROM profile_snapshot
    GROUP BY name, link, score, exercises_completed, problems_solved, signup_date, gender, country_id
)
SELECT link, sum(n)::BIGINT AS rows, count(*)::BIGINT AS distinct_rows
FROM per_row GROUP BY link HAVING sum(n) >= 2
