-- Per account and active year: smallest name, points and solve counts.
SELECT link, year::INTEGER AS year, min(name) AS name, sum(points)::BIGINT AS points,
       count(*) FILTER (WHERE event_type = 'exercise')::BIGINT AS exercises,
       count(*) FILTER (WHERE event_type = 'problem')::BIGINT AS problems,
       count(*)::BIGINT AS events
FROM event_snapshot GROUP BY link, year
