-- Dated DOI records with cleaned DOI, year, month (13 when absent), year-month text.
SELECT upper(trim(DOI)) AS doi, type,
       issued.date_parts[1] AS year,
       coalesce(issued.date_parts[2], 13) AS month,
       CAST(issued.date_parts[1] AS VARCHAR) || '-' || CAST(coalesce(issued.date_parts[2], 13) AS VARCHAR) AS year_month
FROM crossref_metadata
WHERE issued IS NOT NULL AND len(coalesce(issued.date_parts, [])) > 0
