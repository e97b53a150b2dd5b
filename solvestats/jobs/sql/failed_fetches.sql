-- URLs never fetched successfully, with attempts and the latest status.
WITH g AS (
    SELECT url, count(*) AS attempts, min(fetched_at) AS f, max(fetched_at) AS l,
           bool_or(status = 200 AND html IS NOT NULL) AS ok
    FROM site_pages GROUP BY url
)
SELECT g.url, g.attempts::BIGINT AS attempts, g.f AS first_fetched_at, g.l AS last_fetched_at,
       (SELECT max(p.status) FROM site_pages p WHERE p.url = g.url AND p.fetched_at = g.l)::INTEGER
           AS last_status
FROM g WHERE NOT g.ok
