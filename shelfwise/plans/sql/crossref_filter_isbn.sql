-- DOI records naming a catalogue ISBN by exact text, one row per record and ISBN.
SELECT DOI, isbn13, type, publisher
FROM (SELECT DOI, type, publisher, unnest(list_distinct(ISBN)) AS isbn13 FROM crossref_metadata)
WHERE isbn13 IN (SELECT ISBN13 FROM onix_product WHERE ISBN13 IS NOT NULL)
