WITH records AS (
  SELECT ISBN13, RecordReference, TitleDetails[1].TitleElements[1] AS t FROM onix_product WHERE ISBN13 IS NOT NULL
),
titled AS (
  SELECT ISBN13, RecordReference, coalesce(coalesce(t.TitleText, t.TitleWithoutPrefix) || ': ' || t.Subtitle, t.TitleText, t.TitleWithoutPrefix) AS title FROM records
),
books AS (
  SELECT ISBN13, list_distinct(list_transform(regexp_extract_all(title, '[\p{L}\p{Nd}]+'), lambda w: lower(w))) AS words
  FROM (SELECT *, row_number() OVER (PARTITION BY ISBN13 ORDER BY RecordReference DESC, title DESC NULLS LAST) AS rn FROM titled) WHERE rn = 1
),
usage_rows AS (
  SELECT 'jstor_country' AS partner, eISBN AS isbn, Book_Title AS title, Total_Item_Requests AS value FROM jstor_country
  UNION ALL SELECT 'google_books_sales', Primary_ISBN, Title, Qty FROM google_books_sales
  UNION ALL SELECT 'irus_oapen', ISBN, book_title, total_item_requests FROM irus_oapen
  UNION ALL SELECT 'muse_report', isbn, title, usage FROM muse_report
),
unmatched AS (
  SELECT partner, title, count(*) AS n_rows, CAST(sum(value) AS BIGINT) AS value,
         list_distinct(list_transform(regexp_extract_all(title, '[\p{L}\p{Nd}]+'), lambda w: lower(w))) AS words
  FROM usage_rows
  WHERE title IS NOT NULL AND (isbn IS NULL OR isbn NOT IN (SELECT ISBN13 FROM books))
  GROUP BY partner, title
),
scored AS (
  SELECT u.partner, u.title, b.ISBN13, len(list_intersect(u.words, b.words)) / len(list_distinct(u.words || b.words)) AS similarity
  FROM unmatched u JOIN books b ON len(u.words) > 0 AND len(b.words) > 0
),
best AS (
  SELECT *, row_number() OVER (PARTITION BY partner, title ORDER BY similarity DESC, ISBN13) AS rn FROM scored WHERE similarity >= 0.8
)
SELECT u.partner, u.title, u.n_rows, u.value, b.ISBN13, b.similarity
FROM unmatched u LEFT JOIN best b ON b.partner = u.partner AND b.title = u.title AND b.rn = 1
