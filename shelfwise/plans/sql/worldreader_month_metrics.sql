WITH c AS (
  SELECT ISBN AS isbn13, release_date, country[1].code AS country_code, max(country[1].name) AS country_name, sum(total_item_requests) AS value
  FROM item_reports WHERE partner = 'worldreader' AND ISBN IS NOT NULL GROUP BY ISBN, release_date, country[1].code
)
SELECT isbn13, release_date, sum(value) AS value,
       list(struct_pack(country_code := country_code, country_name := country_name, value := value) ORDER BY country_code NULLS FIRST) AS countries
FROM c GROUP BY isbn13, release_date
