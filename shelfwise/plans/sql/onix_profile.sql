-- Completeness profile of the catalogue.
SELECT count(*) AS n_rows,
       count(*) FILTER (WHERE ISBN13 IS NULL) AS no_isbn,
       count(*) FILTER (WHERE coalesce(len(RelatedWorks), 0) = 0) AS no_related_works,
       count(*) FILTER (WHERE coalesce(len(RelatedProducts), 0) = 0) AS no_related_products,
       count(*) FILTER (WHERE Doi IS NULL) AS no_doi,
       count(*) FILTER (WHERE ProductForm IS NULL) AS no_product_form,
       count(*) FILTER (WHERE coalesce(len(Contributors), 0) = 0) AS no_contributors,
       count(*) FILTER (WHERE coalesce(len(TitleDetails), 0) = 0) AS no_titles,
       count(*) FILTER (WHERE NOT coalesce(list_bool_or(list_transform(coalesce(Publishers, []),
           lambda p: coalesce(list_bool_or(list_transform(coalesce(p.Websites, []),
               lambda w: coalesce(len(w.WebsiteLinks), 0) > 0)), false))), false)) AS no_publisher_link
FROM onix_product
