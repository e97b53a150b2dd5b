-- Points and solve counts per year over every saved event.
SELECT year::INTEGER AS year,
       sum(points)::BIGINT AS points_gained,
       count(*) FILTER (WHERE event_type = 'exercise')::BIGINT AS exercises_completed,
       count(*) FILTER (WHERE event_type = 'problem')::BIGINT AS problems_solved
FROM event_snapshot
GROUP BY 1
