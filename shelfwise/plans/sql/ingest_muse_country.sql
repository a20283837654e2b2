-- One row per MUSE line and distinct 13-character ISBN piece.
SELECT book_id, piece AS isbn, title, type, usage, country_id, country,
       CASE WHEN year BETWEEN 1 AND 9999 AND month BETWEEN 1 AND 12
            THEN last_day(make_date(CAST(year AS INTEGER), CAST(month AS INTEGER), 1)) END AS release_date
FROM (
  SELECT *, unnest(list_distinct(list_filter(
           list_transform(CASE WHEN isbns IS NOT NULL THEN string_split(isbns, ',') ELSE [isbn] END, lambda p: trim(p)),
           lambda p: length(p) = 13))) AS piece
  FROM muse_report
)
