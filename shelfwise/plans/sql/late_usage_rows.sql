WITH u AS (
  SELECT 'jstor_country' AS partner, release_date,
         last_day(CAST(try_strptime(Usage_Month || '-01', '%Y-%m-%d') AS DATE)) AS usage_month FROM jstor_country
  UNION ALL SELECT 'irus_oapen', release_date, last_day(end_date) FROM irus_oapen
  UNION ALL SELECT 'google_books_sales', release_date, last_day(Transaction_Date) FROM google_books_sales
)
SELECT partner, release_date, count(*) AS n_rows,
       count(*) FILTER (WHERE usage_month < release_date) AS n_late,
       coalesce(max(CASE WHEN usage_month < release_date
                         THEN (year(release_date) - year(usage_month)) * 12 + month(release_date) - month(usage_month) END), 0)
         AS max_lag_months
FROM u GROUP BY partner, release_date
