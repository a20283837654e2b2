-- Per normalised ISBN named by a dated book or monograph record: book and chapter DOIs.
WITH rows AS (
  SELECT DISTINCT upper(trim(DOI)) AS doi, type,
         unnest(list_distinct(list_filter(list_transform(coalesce(ISBN, []), lambda s: CASE WHEN (regexp_full_match(coalesce(regexp_replace(s, '[^0-9Xx]', '', 'g'), ''), '[0-9]{13}') AND ((ascii(substr(regexp_replace(s, '[^0-9Xx]', '', 'g'), 1, 1)) - 48) * 1 + (ascii(substr(regexp_replace(s, '[^0-9Xx]', '', 'g'), 2, 1)) - 48) * 3 + (ascii(substr(regexp_replace(s, '[^0-9Xx]', '', 'g'), 3, 1)) - 48) * 1 + (ascii(substr(regexp_replace(s, '[^0-9Xx]', '', 'g'), 4, 1)) - 48) * 3 + (ascii(substr(regexp_replace(s, '[^0-9Xx]', '', 'g'), 5, 1)) - 48) * 1 + (ascii(substr(regexp_replace(s, '[^0-9Xx]', '', 'g'), 6, 1)) - 48) * 3 + (ascii(substr(regexp_replace(s, '[^0-9Xx]', '', 'g'), 7, 1)) - 48) * 1 + (ascii(substr(regexp_replace(s, '[^0-9Xx]', '', 'g'), 8, 1)) - 48) * 3 + (ascii(substr(regexp_replace(s, '[^0-9Xx]', '', 'g'), 9, 1)) - 48) * 1 + (ascii(substr(regexp_replace(s, '[^0-9Xx]', '', 'g'), 10, 1)) - 48) * 3 + (ascii(substr(regexp_replace(s, '[^0-9Xx]', '', 'g'), 11, 1)) - 48) * 1 + (ascii(substr(regexp_replace(s, '[^0-9Xx]', '', 'g'), 12, 1)) - 48) * 3 + (ascii(substr(regexp_replace(s, '[^0-9Xx]', '', 'g'), 13, 1)) - 48) * 1) % 10 = 0) THEN regexp_replace(s, '[^0-9Xx]', '', 'g') WHEN regexp_full_match(regexp_replace(s, '[^0-9Xx]', '', 'g'), '[0-9]{9}[0-9X]') AND (11 - ((ascii(substr(regexp_replace(s, '[^0-9Xx]', '', 'g'), 1, 1)) - 48) * 10 + (ascii(substr(regexp_replace(s, '[^0-9Xx]', '', 'g'), 2, 1)) - 48) * 9 + (ascii(substr(regexp_replace(s, '[^0-9Xx]', '', 'g'), 3, 1)) - 48) * 8 + (ascii(substr(regexp_replace(s, '[^0-9Xx]', '', 'g'), 4, 1)) - 48) * 7 + (ascii(substr(regexp_replace(s, '[^0-9Xx]', '', 'g'), 5, 1)) - 48) * 6 + (ascii(substr(regexp_replace(s, '[^0-9Xx]', '', 'g'), 6, 1)) - 48) * 5 + (ascii(substr(regexp_replace(s, '[^0-9Xx]', '', 'g'), 7, 1)) - 48) * 4 + (ascii(substr(regexp_replace(s, '[^0-9Xx]', '', 'g'), 8, 1)) - 48) * 3 + (ascii(substr(regexp_replace(s, '[^0-9Xx]', '', 'g'), 9, 1)) - 48) * 2) % 11) % 11 = CASE WHEN substr(regexp_replace(s, '[^0-9Xx]', '', 'g'), 10, 1) = 'X' THEN 10 ELSE (ascii(substr(regexp_replace(s, '[^0-9Xx]', '', 'g'), 10, 1)) - 48) END THEN ('978' || substr(regexp_replace(s, '[^0-9Xx]', '', 'g'), 1, 9)) || CAST((10 - ((ascii(substr(('978' || substr(regexp_replace(s, '[^0-9Xx]', '', 'g'), 1, 9)), 1, 1)) - 48) * 1 + (ascii(substr(('978' || substr(regexp_replace(s, '[^0-9Xx]', '', 'g'), 1, 9)), 2, 1)) - 48) * 3 + (ascii(substr(('978' || substr(regexp_replace(s, '[^0-9Xx]', '', 'g'), 1, 9)), 3, 1)) - 48) * 1 + (ascii(substr(('978' || substr(regexp_replace(s, '[^0-9Xx]', '', 'g'), 1, 9)), 4, 1)) - 48) * 3 + (ascii(substr(('978' || substr(regexp_replace(s, '[^0-9Xx]', '', 'g'), 1, 9)), 5, 1)) - 48) * 1 + (ascii(substr(('978' || substr(regexp_replace(s, '[^0-9Xx]', '', 'g'), 1, 9)), 6, 1)) - 48) * 3 + (ascii(substr(('978' || substr(regexp_replace(s, '[^0-9Xx]', '', 'g'), 1, 9)), 7, 1)) - 48) * 1 + (ascii(substr(('978' || substr(regexp_replace(s, '[^0-9Xx]', '', 'g'), 1, 9)), 8, 1)) - 48) * 3 + (ascii(substr(('978' || substr(regexp_replace(s, '[^0-9Xx]', '', 'g'), 1, 9)), 9, 1)) - 48) * 1 + (ascii(substr(('978' || substr(regexp_replace(s, '[^0-9Xx]', '', 'g'), 1, 9)), 10, 1)) - 48) * 3 + (ascii(substr(('978' || substr(regexp_replace(s, '[^0-9Xx]', '', 'g'), 1, 9)), 11, 1)) - 48) * 1 + (ascii(substr(('978' || substr(regexp_replace(s, '[^0-9Xx]', '', 'g'), 1, 9)), 12, 1)) - 48) * 3) % 10) % 10 AS VARCHAR) END),
                                          lambda s: s IS NOT NULL))) AS isbn13
  FROM crossref_metadata
  WHERE len(coalesce(issued.date_parts, [])) > 0
),
books AS (SELECT isbn13, list_sort(list_distinct(list(doi))) AS book_dois FROM rows
          WHERE type IN ('book', 'monograph') GROUP BY isbn13),
chapters AS (SELECT isbn13, list_sort(list_distinct(list(doi))) AS chapter_dois FROM rows
             WHERE type = 'book-chapter' GROUP BY isbn13)
SELECT b.isbn13, b.book_dois, coalesce(c.chapter_dois, []) AS chapter_dois
FROM books b LEFT JOIN chapters c USING (isbn13)
