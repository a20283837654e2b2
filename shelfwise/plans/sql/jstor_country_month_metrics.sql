WITH c AS (
  SELECT eISBN AS isbn13, release_date, Country_Name AS country_name, sum(Total_Item_Requests) AS requests
  FROM jstor_country WHERE eISBN IS NOT NULL GROUP BY ALL
)
SELECT isbn13, release_date, sum(requests) AS total,
       list(struct_pack(country_name := country_name, requests := requests) ORDER BY country_name NULLS FIRST) AS countries
FROM c GROUP BY isbn13, release_date
