WITH RECURSIVE muse_pieces AS (
  SELECT piece AS isbn, type, usage, country, institution,
         CASE WHEN year BETWEEN 1 AND 9999 AND month BETWEEN 1 AND 12
              THEN last_day(make_date(CAST(year AS INTEGER), CAST(month AS INTEGER), 1)) END AS release_date
  FROM (SELECT *, unnest(list_distinct(list_filter(
          list_transform(CASE WHEN isbns IS NOT NULL THEN string_split(isbns, ',') ELSE [isbn] END, lambda p: trim(p)),
          lambda p: length(p) = 13))) AS piece FROM muse_report)
)
SELECT release_date FROM google_books_sales WHERE Primary_ISBN IS NOT NULL AND release_date IS NOT NULL
UNION SELECT release_date FROM jstor_country WHERE eISBN IS NOT NULL AND release_date IS NOT NULL
UNION SELECT release_date FROM irus_oapen WHERE ISBN IS NOT NULL AND release_date IS NOT NULL
UNION SELECT release_date FROM muse_pieces WHERE release_date IS NOT NULL
