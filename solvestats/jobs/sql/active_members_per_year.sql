-- Distinct linked accounts and event rows per year.
SELECT year::INTEGER AS year, count(DISTINCT link)::BIGINT AS active_members,
       count(*)::BIGINT AS events
FROM event_snapshot GROUP BY 1
