-- Current pages whose HTML does not end with </html> (case and trailing space ignored).
WITH cur AS (
    SELECT url, html, fetched_at FROM site_pages
    WHERE status = 200 AND html IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY url ORDER BY fetched_at DESC) = 1
)
SELECT url, fetched_at, length(html)::BIGINT AS html_chars FROM cur
WHERE NOT suffix(lower(regexp_replace(html, '[\s\p{Z}]+$', '')), '</html>')
