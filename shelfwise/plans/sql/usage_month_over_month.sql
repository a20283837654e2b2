WITH b AS (
  SELECT eISBN, release_date, sum(Total_Item_Requests) AS requests
  FROM jstor_country WHERE eISBN IS NOT NULL GROUP BY eISBN, release_date
)
SELECT c.eISBN, c.release_date, c.requests, p.requests AS prev_requests, c.requests - p.requests AS change
FROM b c LEFT JOIN b p ON p.eISBN = c.eISBN AND p.release_date = last_day(c.release_date - INTERVAL 1 MONTH)
