SELECT eISBN, Usage_Month, sum(Total_Item_Requests) AS requests, count(*) AS n_rows, max(release_date) AS last_release
FROM jstor_country WHERE eISBN IS NOT NULL GROUP BY eISBN, Usage_Month
