-- Related editions raised to products: smallest parent RecordReference, then earliest position wins.
WITH c AS (
  SELECT RecordReference AS parent_ref, ISBN13 AS parent_isbn13,
         generate_subscripts(RelatedProducts, 1) AS pos, unnest(RelatedProducts) AS rp
  FROM onix_product
),
c2 AS (
  SELECT parent_ref, parent_isbn13, pos, rp.ISBN13 AS isbn,
         CASE WHEN list_contains(coalesce(rp.ProductRelationCodes, []), 'Alternative format') THEN 'Alternative format'
              WHEN list_contains(coalesce(rp.ProductRelationCodes, []), 'Epublication based on (print product)')
              THEN 'Electronic version available as' END AS back_link
  FROM c
),
c3 AS (
  SELECT * FROM c2
  WHERE isbn IS NOT NULL AND back_link IS NOT NULL
    AND isbn NOT IN (SELECT ISBN13 FROM onix_product WHERE ISBN13 IS NOT NULL)
)
SELECT parent_ref || '_' || isbn AS RecordReference, isbn AS ISBN13, parent_isbn13, back_link
FROM (SELECT *, row_number() OVER (PARTITION BY isbn ORDER BY parent_ref, pos,
                                   parent_isbn13 NULLS FIRST, back_link NULLS FIRST) AS rn FROM c3)
WHERE rn = 1
