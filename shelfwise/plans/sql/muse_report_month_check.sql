-- Per MUSE file month: lines, distinct (year, month) periods, consistency.
SELECT file_month,
       count(*) AS n_lines,
       count(DISTINCT struct_pack(y := year, m := month)) AS n_periods,
       count(DISTINCT struct_pack(y := year, m := month)) = 1
         AND coalesce(min(CASE WHEN year BETWEEN 1 AND 9999 AND month BETWEEN 1 AND 12
                               THEN last_day(make_date(CAST(year AS INTEGER), CAST(month AS INTEGER), 1)) END) = file_month, false)
         AS consistent
FROM muse_report
GROUP BY file_month
