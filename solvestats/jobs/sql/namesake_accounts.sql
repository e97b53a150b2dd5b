-- Names held by two or more distinct links.
SELECT name, count(DISTINCT link)::BIGINT AS accounts
FROM profile_snapshot GROUP BY name HAVING count(DISTINCT link) >= 2
