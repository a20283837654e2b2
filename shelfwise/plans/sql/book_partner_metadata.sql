WITH books AS (SELECT DISTINCT ISBN13 FROM onix_product WHERE ISBN13 IS NOT NULL),
dois AS (
  SELECT upper(trim(DOI)) AS doi, title, type, publisher, issued.date_parts[1] AS y, coalesce(issued.date_parts[2], 13) AS m,
         list_sort(list_distinct(list_filter(list_transform(coalesce(ISBN, []), lambda s: CASE WHEN (regexp_full_match(coalesce(regexp_replace(s, '[^0-9Xx]', '', 'g'), ''), '[0-9]{13}') AND ((ascii(substr(regexp_replace(s, '[^0-9Xx]', '', 'g'), 1, 1)) - 48) * 1 + (ascii(substr(regexp_replace(s, '[^0-9Xx]', '', 'g'), 2, 1)) - 48) * 3 + (ascii(substr(regexp_replace(s, '[^0-9Xx]', '', 'g'), 3, 1)) - 48) * 1 + (ascii(substr(regexp_replace(s, '[^0-9Xx]', '', 'g'), 4, 1)) - 48) * 3 + (ascii(substr(regexp_replace(s, '[^0-9Xx]', '', 'g'), 5, 1)) - 48) * 1 + (ascii(substr(regexp_replace(s, '[^0-9Xx]', '', 'g'), 6, 1)) - 48) * 3 + (ascii(substr(regexp_replace(s, '[^0-9Xx]', '', 'g'), 7, 1)) - 48) * 1 + (ascii(substr(regexp_replace(s, '[^0-9Xx]', '', 'g'), 8, 1)) - 48) * 3 + (ascii(substr(regexp_replace(s, '[^0-9Xx]', '', 'g'), 9, 1)) - 48) * 1 + (ascii(substr(regexp_replace(s, '[^0-9Xx]', '', 'g'), 10, 1)) - 48) * 3 + (ascii(substr(regexp_replace(s, '[^0-9Xx]', '', 'g'), 11, 1)) - 48) * 1 + (ascii(substr(regexp_replace(s, '[^0-9Xx]', '', 'g'), 12, 1)) - 48) * 3 + (ascii(substr(regexp_replace(s, '[^0-9Xx]', '', 'g'), 13, 1)) - 48) * 1) % 10 = 0) THEN regexp_replace(s, '[^0-9Xx]', '', 'g') WHEN regexp_full_match(regexp_replace(s, '[^0-9Xx]', '', 'g'), '[0-9]{9}[0-9X]') AND (11 - ((ascii(substr(regexp_replace(s, '[^0-9Xx]', '', 'g'), 1, 1)) - 48) * 10 + (ascii(substr(regexp_replace(s, '[^0-9Xx]', '', 'g'), 2, 1)) - 48) * 9 + (ascii(substr(regexp_replace(s, '[^0-9Xx]', '', 'g'), 3, 1)) - 48) * 8 + (ascii(substr(regexp_replace(s, '[^0-9Xx]', '', 'g'), 4, 1)) - 48) * 7 + (ascii(substr(regexp_replace(s, '[^0-9Xx]', '', 'g'), 5, 1)) - 48) * 6 + (ascii(substr(regexp_replace(s, '[^0-9Xx]', '', 'g'), 6, 1)) - 48) * 5 + (ascii(substr(regexp_replace(s, '[^0-9Xx]', '', 'g'), 7, 1)) - 48) * 4 + (ascii(substr(regexp_replace(s, '[^0-9Xx]', '', 'g'), 8, 1)) - 48) * 3 + (ascii(substr(regexp_replace(s, '[^0-9Xx]', '', 'g'), 9, 1)) - 48) * 2) % 11) % 11 = CASE WHEN substr(regexp_replace(s, '[^0-9Xx]', '', 'g'), 10, 1) = 'X' THEN 10 ELSE (ascii(substr(regexp_replace(s, '[^0-9Xx]', '', 'g'), 10, 1)) - 48) END THEN ('978' || substr(regexp_replace(s, '[^0-9Xx]', '', 'g'), 1, 9)) || CAST((10 - ((ascii(substr(('978' || substr(regexp_replace(s, '[^0-9Xx]', '', 'g'), 1, 9)), 1, 1)) - 48) * 1 + (ascii(substr(('978' || substr(regexp_replace(s, '[^0-9Xx]', '', 'g'), 1, 9)), 2, 1)) - 48) * 3 + (ascii(substr(('978' || substr(regexp_replace(s, '[^0-9Xx]', '', 'g'), 1, 9)), 3, 1)) - 48) * 1 + (ascii(substr(('978' || substr(regexp_replace(s, '[^0-9Xx]', '', 'g'), 1, 9)), 4, 1)) - 48) * 3 + (ascii(substr(('978' || substr(regexp_replace(s, '[^0-9Xx]', '', 'g'), 1, 9)), 5, 1)) - 48) * 1 + (ascii(substr(('978' || substr(regexp_replace(s, '[^0-9Xx]', '', 'g'), 1, 9)), 6, 1)) - 48) * 3 + (ascii(substr(('978' || substr(regexp_replace(s, '[^0-9Xx]', '', 'g'), 1, 9)), 7, 1)) - 48) * 1 + (ascii(substr(('978' || substr(regexp_replace(s, '[^0-9Xx]', '', 'g'), 1, 9)), 8, 1)) - 48) * 3 + (ascii(substr(('978' || substr(regexp_replace(s, '[^0-9Xx]', '', 'g'), 1, 9)), 9, 1)) - 48) * 1 + (ascii(substr(('978' || substr(regexp_replace(s, '[^0-9Xx]', '', 'g'), 1, 9)), 10, 1)) - 48) * 3 + (ascii(substr(('978' || substr(regexp_replace(s, '[^0-9Xx]', '', 'g'), 1, 9)), 11, 1)) - 48) * 1 + (ascii(substr(('978' || substr(regexp_replace(s, '[^0-9Xx]', '', 'g'), 1, 9)), 12, 1)) - 48) * 3) % 10) % 10 AS VARCHAR) END),
                                             lambda s: s IS NOT NULL))) AS isbns
  FROM crossref_metadata WHERE len(coalesce(issued.date_parts, [])) > 0
),
named AS (SELECT *, unnest(isbns) AS ISBN13 FROM dois),
objects AS (
  SELECT ISBN13, list(struct_pack(doi := doi, title := title, type := type, publisher := publisher, published_year := y,
                                  published_year_month := y || '-' || m, work_isbns := isbns) ORDER BY doi) AS crossref_objects
  FROM named WHERE type IN ('book', 'monograph') GROUP BY ISBN13
),
chapters AS (
  SELECT ISBN13, list(struct_pack(doi := doi, title := title, type := type) ORDER BY doi) AS chapters
  FROM named WHERE type = 'book-chapter' GROUP BY ISBN13
),
sales AS (
  SELECT Primary_ISBN AS ISBN13, struct_pack(Imprint_Name := max(Imprint_Name), Title := max(Title), Author := max(Author)) AS google_books_sales
  FROM google_books_sales GROUP BY Primary_ISBN
),
jstor AS (
  SELECT eISBN AS ISBN13, struct_pack(Book_Title := max(Book_Title), Book_ID := max(Book_ID), Authors := max(Authors), ISBN := max(ISBN), eISBN := max(eISBN),
    Copyright_Year := max(Copyright_Year), Disciplines := max(Disciplines), Usage_Type := max(Usage_Type)) AS jstor_country
  FROM jstor_country GROUP BY eISBN
),
muse AS (
  SELECT piece AS ISBN13, struct_pack(Book_Title := max(title)) AS muse_country
  FROM (SELECT title, trim(unnest(CASE WHEN isbns IS NOT NULL THEN string_split(isbns, ',') ELSE [isbn] END)) AS piece FROM muse_report)
  GROUP BY piece
),
oapen AS (
  SELECT ISBN AS ISBN13, struct_pack(book_title := max(book_title), publisher := max(publisher)) AS irus_oapen
  FROM irus_oapen GROUP BY ISBN
)
SELECT ISBN13, coalesce(crossref_objects, []) AS crossref_objects,
       CASE WHEN crossref_objects IS NULL THEN [] ELSE coalesce(chapters, []) END AS chapters,
       google_books_sales, jstor_country, CASE WHEN length(ISBN13) = 13 THEN muse_country END AS muse_country, irus_oapen
FROM books LEFT JOIN objects USING (ISBN13) LEFT JOIN chapters USING (ISBN13) LEFT JOIN sales USING (ISBN13)
LEFT JOIN jstor USING (ISBN13) LEFT JOIN muse USING (ISBN13) LEFT JOIN oapen USING (ISBN13)
