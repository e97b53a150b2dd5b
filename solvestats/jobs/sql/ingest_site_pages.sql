-- Current page per URL: the latest fetch with status 200 and non-null HTML.
SELECT url, html, fetched_at FROM site_pages
WHERE status = 200 AND html IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY url ORDER BY fetched_at DESC) = 1
