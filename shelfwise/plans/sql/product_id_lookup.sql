-- GTIN-13 and proprietary ids mapped to the smallest ISBN13 carrying them.
SELECT 'GTIN_13' AS id_type, GTIN_13 AS id_value, min(ISBN13) AS isbn13
FROM onix_product WHERE ISBN13 IS NOT NULL AND GTIN_13 IS NOT NULL GROUP BY GTIN_13
UNION ALL
SELECT 'PID_Proprietary', PID_Proprietary, min(ISBN13)
FROM onix_product WHERE ISBN13 IS NOT NULL AND PID_Proprietary IS NOT NULL GROUP BY PID_Proprietary
