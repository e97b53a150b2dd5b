-- Lifetime activity per account.
SELECT link, min(name) AS name, count(*)::BIGINT AS events, sum(points)::BIGINT AS points,
       count(*) FILTER (WHERE event_type = 'problem')::BIGINT AS problems,
       min(event_dt) AS first_event, max(event_dt) AS last_event,
       count(DISTINCT year)::BIGINT AS active_years
FROM event_snapshot GROUP BY link
