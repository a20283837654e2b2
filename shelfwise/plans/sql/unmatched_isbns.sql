WITH nodes AS (SELECT DISTINCT ISBN13 AS node FROM onix_product WHERE ISBN13 IS NOT NULL),
p AS (
  SELECT 'jstor_country' AS partner, eISBN AS isbn, max(Book_Title) AS title, count(*) AS n_rows FROM jstor_country WHERE eISBN IS NOT NULL GROUP BY eISBN
  UNION ALL SELECT 'irus_oapen', ISBN, max(book_title), count(*) FROM irus_oapen WHERE ISBN IS NOT NULL GROUP BY ISBN
  UNION ALL SELECT 'muse_report', isbn, max(title), count(*) FROM muse_report WHERE isbn IS NOT NULL GROUP BY isbn
  UNION ALL SELECT 'google_books_sales', Primary_ISBN, max(Title), count(*) FROM google_books_sales WHERE Primary_ISBN IS NOT NULL GROUP BY Primary_ISBN
)
SELECT partner, isbn, title, n_rows FROM p WHERE isbn NOT IN (SELECT node FROM nodes)
