WITH RECURSIVE muse_pieces AS (
  SELECT piece AS isbn, type, usage, country, institution,
         CASE WHEN year BETWEEN 1 AND 9999 AND month BETWEEN 1 AND 12
              THEN last_day(make_date(CAST(year AS INTEGER), CAST(month AS INTEGER), 1)) END AS release_date
  FROM (SELECT *, unnest(list_distinct(list_filter(
          list_transform(CASE WHEN isbns IS NOT NULL THEN string_split(isbns, ',') ELSE [isbn] END, lambda p: trim(p)),
          lambda p: length(p) = 13))) AS piece FROM muse_report)
),
c AS (
  SELECT isbn AS isbn13, release_date, country,
         sum(CASE WHEN type = 'full book' THEN usage ELSE 0 END) AS book_usage,
         sum(CASE WHEN type = 'chapter' THEN usage ELSE 0 END) AS chapter_usage
  FROM muse_pieces WHERE release_date IS NOT NULL GROUP BY ALL
)
SELECT isbn13, release_date,
       list(struct_pack(country := country, book_usage := book_usage, chapter_usage := chapter_usage)
            ORDER BY country NULLS FIRST) AS countries
FROM c GROUP BY isbn13, release_date
