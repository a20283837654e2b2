-- Distinct cleaned catalogue DOIs with their registrant prefix.
WITH d AS (
  SELECT DISTINCT upper(trim(regexp_replace(Doi, '^[Hh][Tt][Tt][Pp][Ss]?://[Dd][Oo][Ii]\.[Oo][Rr][Gg]/', ''))) AS doi
  FROM onix_product WHERE Doi IS NOT NULL
)
SELECT doi, nullif(regexp_extract(doi, '^(10\.[0-9]{4,9})', 1), '') AS prefix FROM d
