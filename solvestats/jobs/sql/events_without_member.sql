-- Event links absent from the member table, summed per link.
SELECT link, count(*)::BIGINT AS events, sum(points)::BIGINT AS points,
       min(year)::INTEGER AS first_year, max(year)::INTEGER AS last_year
FROM event_snapshot
WHERE link NOT IN (SELECT link FROM profile_snapshot WHERE link IS NOT NULL)
GROUP BY link
