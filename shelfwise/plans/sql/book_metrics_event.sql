WITH e AS (
  SELECT publication_id AS ISBN13, release_date, publication_whole_or_part AS part,
         publication_format AS format, unnest(page_views.referrer) AS r
  FROM google_analytics
  WHERE publication_type = 'book' AND publication_id IN (SELECT ISBN13 FROM onix_product)
)
SELECT ISBN13, release_date, r.name AS event,
       sum(r.value) FILTER (part = '(citation)') AS views,
       sum(r.value) FILTER (part <> '(citation)') AS downloads
FROM e
WHERE r IS NOT NULL
  AND (part = '(citation)' OR (part IN ('whole', 'part') AND format IN ('PDF', 'HTML', 'EPUB', 'MOBI')))
GROUP BY ALL
