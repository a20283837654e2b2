WITH b AS (
  SELECT release_date, eISBN, sum(Total_Item_Requests) AS requests
  FROM jstor_country WHERE eISBN IS NOT NULL GROUP BY release_date, eISBN
)
SELECT release_date, CAST(rank AS INTEGER) AS rank, eISBN, requests FROM (
  SELECT *, row_number() OVER (PARTITION BY release_date ORDER BY requests DESC NULLS LAST, eISBN ASC) AS rank FROM b
) WHERE rank <= 10
