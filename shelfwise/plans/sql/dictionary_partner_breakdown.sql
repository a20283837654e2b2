WITH parts AS (
  SELECT isbn AS ISBN13, file_month AS release_date, country AS name, CAST(sum(usage) AS BIGINT) AS value
  FROM muse_report WHERE isbn IN (SELECT ISBN13 FROM onix_product) AND file_month IS NOT NULL GROUP BY ALL
)
SELECT 'muse_pilot' AS partner, ISBN13, release_date, sum(value) AS total,
       list(struct_pack(name := name, value := value) ORDER BY name NULLS FIRST) AS breakdown
FROM parts GROUP BY ISBN13, release_date
