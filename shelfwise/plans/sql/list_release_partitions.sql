-- Rows per loaded release month of each usage table.
SELECT 'google_books_sales' AS partner, release_date, count(*) AS n_rows FROM google_books_sales GROUP BY release_date
UNION ALL
SELECT 'jstor_country', release_date, count(*) FROM jstor_country GROUP BY release_date
UNION ALL
SELECT 'irus_oapen', release_date, count(*) FROM irus_oapen GROUP BY release_date
UNION ALL
SELECT 'muse_report', file_month, count(*) FROM muse_report GROUP BY file_month
ORDER BY partner, release_date DESC
