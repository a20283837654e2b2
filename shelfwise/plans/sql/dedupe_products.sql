-- One row per ISBN13, its record count and an error text for repeats.
SELECT ISBN13, max(RecordReference) AS RecordReference, count(*) AS n_records,
       CASE WHEN count(*) > 1 THEN 'ISBN13 ' || ISBN13 || ' appears ' || CAST(count(*) AS VARCHAR) || ' times' END AS error
FROM onix_product WHERE ISBN13 IS NOT NULL GROUP BY ISBN13
