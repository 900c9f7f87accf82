-- Timing-document names opened by the anchors of each crawled event page.
WITH onclick AS (
    SELECT page_id, unnest(list_filter(
        list_concat(regexp_extract_all(html, '<a\b[^>]*?\bonclick\s*=\s*(?:"([^"]*)"|''([^'']*)'')', 1),
                    regexp_extract_all(html, '<a\b[^>]*?\bonclick\s*=\s*(?:"([^"]*)"|''([^'']*)'')', 2)),
        lambda v: v <> '')) AS v
    FROM event_pages
),
names AS (SELECT page_id, unnest(regexp_extract_all(v, '\d{4}_\d{2}_[A-Za-z]{3}_F1_([^''"\s]*?\.pdf)', 1)) AS name FROM onclick)
SELECT DISTINCT page_id, regexp_replace(name, '\.pdf$', '') AS link_name FROM names WHERE contains(name, 'Timing_')
