-- One record per ISBN13: the largest RecordReference wins.
SELECT ISBN13, RecordReference, title, product_form FROM (
  SELECT ISBN13, RecordReference,
         coalesce(TitleDetails[1].TitleElements[1].TitleText, TitleDetails[1].TitleElements[1].TitleWithoutPrefix) AS title, ProductForm AS product_form,
         row_number() OVER (PARTITION BY ISBN13 ORDER BY RecordReference DESC,
                            coalesce(TitleDetails[1].TitleElements[1].TitleText, TitleDetails[1].TitleElements[1].TitleWithoutPrefix) DESC NULLS LAST,
                            ProductForm DESC NULLS LAST) AS rn
  FROM onix_product WHERE ISBN13 IS NOT NULL
) WHERE rn = 1
