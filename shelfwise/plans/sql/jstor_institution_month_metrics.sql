WITH i AS (
  SELECT eISBN AS isbn13, release_date, Institution AS institution, sum(Total_Item_Requests) AS requests
  FROM jstor_institution WHERE eISBN IS NOT NULL GROUP BY ALL
)
SELECT isbn13, release_date, sum(requests) AS total,
       list(struct_pack(institution := institution, requests := requests) ORDER BY institution NULLS FIRST) AS institutions
FROM i GROUP BY isbn13, release_date
