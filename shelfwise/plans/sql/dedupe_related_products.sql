-- Per record: related ISBN13s without self-references; the last repeated entry's codes win.
WITH r AS (SELECT *, row_number() OVER () AS rid FROM onix_product),
e AS (
  SELECT rid, RecordReference, ISBN13, generate_subscripts(RelatedProducts, 1) AS pos, unnest(RelatedProducts) AS rp
  FROM r
),
f AS (
  SELECT *, rp.ISBN13 AS related_isbn13 FROM e
  WHERE rp.ISBN13 IS NOT NULL AND (ISBN13 IS NULL OR rp.ISBN13 <> ISBN13)
)
SELECT RecordReference, ISBN13, related_isbn13, rp.ProductRelationCodes AS relation_codes
FROM f
WHERE NOT EXISTS (SELECT 1 FROM f g WHERE g.rid = f.rid AND g.related_isbn13 = f.related_isbn13 AND g.pos > f.pos)
