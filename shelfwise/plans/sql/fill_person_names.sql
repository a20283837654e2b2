-- One row per record and contributor with display names filled from their parts.
WITH c AS (
  SELECT RecordReference, CAST(generate_subscripts(Contributors, 1) - 1 AS INTEGER) AS position,
         unnest(Contributors) AS c
  FROM onix_product
)
SELECT RecordReference, position,
       CASE WHEN c.PersonName IS NOT NULL AND c.PersonName <> '' THEN c.PersonName
            WHEN coalesce(c.NamesBeforeKey, '') <> '' AND coalesce(c.KeyNames, '') <> ''
            THEN c.NamesBeforeKey || ' ' || c.KeyNames END AS PersonName,
       CASE WHEN c.PersonNameInverted IS NOT NULL AND c.PersonNameInverted <> '' THEN c.PersonNameInverted
            WHEN coalesce(c.NamesBeforeKey, '') <> '' AND coalesce(c.KeyNames, '') <> ''
            THEN c.KeyNames || ', ' || c.NamesBeforeKey END AS PersonNameInverted
FROM c
