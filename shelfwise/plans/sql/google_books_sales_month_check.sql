-- Per report month: all lines, lines dated outside the month (or undated), ok flag.
SELECT release_date,
       count(*) AS n_lines,
       count(*) FILTER (WHERE NOT coalesce(last_day(Transaction_Date) = release_date, false)) AS n_outside,
       count(*) FILTER (WHERE NOT coalesce(last_day(Transaction_Date) = release_date, false)) = 0 AS ok
FROM google_books_sales
GROUP BY release_date
