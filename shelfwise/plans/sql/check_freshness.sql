-- Is last month's release loaded in each usage table, as of today.
WITH latest AS (
  SELECT 'google_books_sales' AS partner, max(release_date) AS latest FROM google_books_sales
  UNION ALL SELECT 'jstor_country', max(release_date) FROM jstor_country
  UNION ALL SELECT 'irus_oapen', max(release_date) FROM irus_oapen
  UNION ALL SELECT 'muse_report', max(file_month) FROM muse_report
)
SELECT partner,
       CAST(last_day(date_trunc('month', current_date) - INTERVAL 1 MONTH) AS DATE) AS expected,
       latest,
       CASE WHEN latest >= CAST(last_day(date_trunc('month', current_date) - INTERVAL 1 MONTH) AS DATE) THEN 'loaded'
            WHEN day(current_date) > 4 THEN 'late' ELSE 'waiting' END AS status
FROM latest
