WITH c AS (
  SELECT Primary_ISBN AS isbn13, release_date, Country_of_Sale AS country, sum(Qty) AS qty
  FROM google_books_sales WHERE Primary_ISBN IS NOT NULL GROUP BY ALL
)
SELECT isbn13, release_date, sum(qty) AS qty,
       list(struct_pack(country := country, qty := qty) ORDER BY country NULLS FIRST) AS countries
FROM c GROUP BY isbn13, release_date
