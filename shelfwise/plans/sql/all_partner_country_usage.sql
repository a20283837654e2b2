WITH muse_pieces AS (
  SELECT piece AS isbn, type, usage, country,
         CASE WHEN year BETWEEN 1 AND 9999 AND month BETWEEN 1 AND 12
              THEN last_day(make_date(CAST(year AS INTEGER), CAST(month AS INTEGER), 1)) END AS release_date
  FROM (SELECT *, unnest(list_distinct(list_filter(
          list_transform(CASE WHEN isbns IS NOT NULL THEN string_split(isbns, ',') ELSE [isbn] END, lambda p: trim(p)),
          lambda p: length(p) = 13))) AS piece FROM muse_report)
),
entries AS (
  SELECT 'google_books_sales' AS partner, 'code' AS kind, Primary_ISBN AS isbn, release_date, Country_of_Sale AS name, Qty AS value FROM google_books_sales
  UNION ALL SELECT 'jstor_country', 'jstor', eISBN, release_date, Country_Name, Total_Item_Requests FROM jstor_country
  UNION ALL SELECT 'muse_report', 'muse', isbn, release_date, country, CASE WHEN type IN ('full book', 'chapter') THEN coalesce(usage, 0) ELSE 0 END FROM muse_pieces
  UNION ALL SELECT 'irus_oapen', 'code', ISBN, release_date, c.code, c.total_item_requests FROM (SELECT *, unnest(country) AS c FROM irus_oapen)
  UNION ALL SELECT partner, 'code', ISBN, release_date, c.code, c.total_item_requests FROM (SELECT *, unnest(country) AS c FROM item_reports)
  UNION ALL SELECT 'google_analytics', 'analytics', publication_id, release_date, c.name, c.value
  FROM (SELECT *, unnest(page_views.country) AS c FROM google_analytics
        WHERE publication_type = 'book' AND publication_format IN ('PDF', 'HTML', 'EPUB', 'MOBI') AND publication_whole_or_part IN ('whole', 'part'))
),
names AS (
  SELECT 'code' AS kind, alpha2 AS name, alpha2 FROM country_lookup
  UNION SELECT 'jstor', alpha2, alpha2 FROM country_lookup
  UNION SELECT 'jstor', jstor_name, alpha2 FROM country_lookup
  UNION SELECT 'muse', muse_name, alpha2 FROM country_lookup
  UNION SELECT 'analytics', google_analytics_name, alpha2 FROM country_lookup
)
SELECT e.partner, e.isbn AS ISBN13, e.release_date, n.alpha2, c.wikipedia_name AS country_name, CAST(sum(e.value) AS BIGINT) AS value
FROM entries e JOIN names n USING (kind, name) JOIN country_lookup c ON c.alpha2 = n.alpha2
WHERE e.isbn IN (SELECT ISBN13 FROM onix_product) AND e.release_date IS NOT NULL
GROUP BY ALL
