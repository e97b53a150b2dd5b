-- Saved events that satisfy the event rules.
SELECT name, link, event_dt, year, points, event_type
FROM event_snapshot
WHERE link IS NOT NULL AND event_dt IS NOT NULL AND year = year(event_dt)
  AND points IS NOT NULL AND points >= 0 AND event_type IN ('exercise', 'problem')
