-- Each record's preferred product identifier and its type.
SELECT RecordReference,
       coalesce(ISBN13, GTIN_13, Doi, PID_Proprietary) AS product_id,
       CASE WHEN ISBN13 IS NOT NULL THEN 'ISBN13' WHEN GTIN_13 IS NOT NULL THEN 'GTIN_13'
            WHEN Doi IS NOT NULL THEN 'DOI' WHEN PID_Proprietary IS NOT NULL THEN 'PID_Proprietary' END AS id_type,
       CASE WHEN coalesce(ISBN13, GTIN_13, Doi, PID_Proprietary) IS NULL THEN 'no product identifier' END AS error
FROM onix_product
