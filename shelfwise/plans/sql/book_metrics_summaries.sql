WITH RECURSIVE src AS (SELECT *, row_number() OVER () AS rid FROM onix_product),
nodes AS (SELECT DISTINCT ISBN13 AS node FROM onix_product WHERE ISBN13 IS NOT NULL),
lookup AS (
  SELECT 'GTIN_13' AS id_type, GTIN_13 AS id_value, min(ISBN13) AS isbn13
  FROM onix_product WHERE ISBN13 IS NOT NULL AND GTIN_13 IS NOT NULL GROUP BY GTIN_13
  UNION ALL
  SELECT 'PID_Proprietary', PID_Proprietary, min(ISBN13)
  FROM onix_product WHERE ISBN13 IS NOT NULL AND PID_Proprietary IS NOT NULL GROUP BY PID_Proprietary
),
rw AS (SELECT rid, ISBN13, unnest(RelatedWorks) AS r FROM src WHERE ISBN13 IS NOT NULL),
manif AS (SELECT rid, ISBN13, r, row_number() OVER () AS eid FROM rw WHERE r.WorkRelationCode = 'Manifestation of'),
ids AS (SELECT rid, ISBN13, eid, generate_subscripts(r.WorkIdentifiers, 1) AS pos, unnest(r.WorkIdentifiers) AS wi FROM manif),
ranked AS (
  SELECT rid, ISBN13, eid, pos, wi.WorkIDType AS t, wi.IDValue AS v,
         CASE wi.WorkIDType WHEN 'ISBN-13' THEN 0 WHEN 'GTIN_13' THEN 1 WHEN 'GTIN-13' THEN 1
              WHEN 'DOI' THEN 2 WHEN 'Proprietary' THEN 3 ELSE 4 END AS rk
  FROM ids
),
best AS (SELECT rid, ISBN13, eid, arg_min(struct_pack(t := t, v := v), rk * 100000 + pos) AS b FROM ranked GROUP BY rid, ISBN13, eid),
manif_t AS (
  SELECT rid, ISBN13, b.v AS target,
         CASE WHEN b.t IN ('GTIN_13', 'GTIN-13') THEN 'GTIN_13' WHEN b.t = 'Proprietary' THEN 'PID_Proprietary' END AS lt
  FROM best
),
manif_r AS (
  SELECT m.rid, m.ISBN13, m.target, CASE WHEN m.lt IS NULL THEN m.target ELSE l.isbn13 END AS resolved
  FROM manif_t m LEFT JOIN lookup l ON l.id_type = m.lt AND l.id_value = m.target
),
rp AS (SELECT ISBN13, unnest(RelatedProducts) AS p FROM onix_product WHERE ISBN13 IS NOT NULL),
rp_t AS (
  SELECT ISBN13, p.ProductRelationCodes AS codes, coalesce(p.ISBN13, p.GTIN_13, p.DOI, p.PID_Proprietary) AS target,
         CASE WHEN p.ISBN13 IS NOT NULL THEN 'ISBN13' WHEN p.GTIN_13 IS NOT NULL THEN 'GTIN_13'
              WHEN p.DOI IS NOT NULL THEN 'DOI' WHEN p.PID_Proprietary IS NOT NULL THEN 'PID_Proprietary' END AS kind
  FROM rp
),
rp_r AS (
  SELECT r.ISBN13, r.codes, r.target, r.kind,
         CASE WHEN r.kind = 'ISBN13' THEN r.target WHEN r.kind IN ('GTIN_13', 'PID_Proprietary') THEN l.isbn13 END AS resolved
  FROM rp_t r LEFT JOIN lookup l ON l.id_type = r.kind AND l.id_value = r.target
  WHERE r.target IS NOT NULL
),
work_edges AS (
  SELECT ISBN13 AS a, resolved AS b FROM manif_r WHERE resolved IN (SELECT node FROM nodes)
  UNION ALL
  SELECT ISBN13, resolved FROM rp_r
  WHERE list_has_any(codes, ['Alternative format', 'Is remaindered as', 'Is remainder of', 'Epublication based on (print product)', 'POD replacement for', 'Replaced by POD', 'Electronic version available as', 'Is signed version of', 'Has signed version']) AND resolved IN (SELECT node FROM nodes)
),
family_edges AS (
  SELECT ISBN13 AS a, resolved AS b FROM rp_r
  WHERE list_has_any(codes, ['Replaces', 'Replaced by', 'Is special edition of', 'Has special edition', 'Is prebound edition of', 'Is original of prebound edition', 'Is facsimile of', 'Is original of facsimile', 'Is later edition of first edition']) AND resolved IN (SELECT node FROM nodes)
),
und_w AS (SELECT a, b FROM work_edges UNION SELECT b, a FROM work_edges),
und_f AS (SELECT a, b FROM und_w UNION SELECT a, b FROM family_edges UNION SELECT b, a FROM family_edges),
reach_w(node, other) AS (
  SELECT node, node FROM nodes
  UNION SELECT r.node, u.b FROM reach_w r JOIN und_w u ON r.other = u.a
),
reach_f(node, other) AS (
  SELECT node, node FROM nodes
  UNION SELECT r.node, u.b FROM reach_f r JOIN und_f u ON r.other = u.a
),
groups AS (
  SELECT w.node AS isbn13, w.work_id, f.work_family_id
  FROM (SELECT node, max(other) AS work_id FROM reach_w GROUP BY node) w
  JOIN (SELECT node, max(other) AS work_family_id FROM reach_f GROUP BY node) f USING (node)
),
records AS (
  SELECT * FROM (
    SELECT ISBN13, RecordReference,
           coalesce(coalesce(TitleDetails[1].TitleElements[1].TitleText, TitleDetails[1].TitleElements[1].TitleWithoutPrefix) || ': ' || TitleDetails[1].TitleElements[1].Subtitle,
                    coalesce(TitleDetails[1].TitleElements[1].TitleText, TitleDetails[1].TitleElements[1].TitleWithoutPrefix)) AS title,
           TRY_CAST(substr(list_filter(PublishingDates, lambda d: d.PublishingDateRole = 'Publication date')[1].Date, 1, 4) AS BIGINT) AS published_year,
           list_filter(Publishers, lambda p: p.PublishingRole = 'Publisher')[1].PublisherName AS publisher,
           coalesce(Contributors, []) AS contributors, coalesce(Subjects, []) AS subjects,
           row_number() OVER (PARTITION BY ISBN13 ORDER BY RecordReference DESC,
             coalesce(coalesce(TitleDetails[1].TitleElements[1].TitleText, TitleDetails[1].TitleElements[1].TitleWithoutPrefix) || ': ' || TitleDetails[1].TitleElements[1].Subtitle,
                      coalesce(TitleDetails[1].TitleElements[1].TitleText, TitleDetails[1].TitleElements[1].TitleWithoutPrefix)) DESC NULLS LAST) AS rn
    FROM onix_product WHERE ISBN13 IS NOT NULL
  ) WHERE rn = 1
),
muse_pieces AS (
  SELECT piece AS isbn, type, usage, country, institution,
         CASE WHEN year BETWEEN 1 AND 9999 AND month BETWEEN 1 AND 12
              THEN last_day(make_date(CAST(year AS INTEGER), CAST(month AS INTEGER), 1)) END AS release_date
  FROM (SELECT *, unnest(list_distinct(list_filter(
          list_transform(CASE WHEN isbns IS NOT NULL THEN string_split(isbns, ',') ELSE [isbn] END, lambda p: trim(p)),
          lambda p: length(p) = 13))) AS piece FROM muse_report)
),
vals AS (
  SELECT Primary_ISBN AS isbn13, release_date, Qty AS gb_qty, CAST(NULL AS BIGINT) AS jstor_requests,
         CAST(NULL AS BIGINT) AS oapen_requests, CAST(NULL AS BIGINT) AS muse_book_usage, CAST(NULL AS BIGINT) AS muse_chapter_usage
  FROM google_books_sales WHERE Primary_ISBN IS NOT NULL AND release_date IS NOT NULL
  UNION ALL
  SELECT eISBN, release_date, NULL, Total_Item_Requests, NULL, NULL, NULL
  FROM jstor_country WHERE eISBN IS NOT NULL AND release_date IS NOT NULL
  UNION ALL
  SELECT ISBN, release_date, NULL, NULL, total_item_requests, NULL, NULL
  FROM irus_oapen WHERE ISBN IS NOT NULL AND release_date IS NOT NULL
  UNION ALL
  SELECT isbn, release_date, NULL, NULL, NULL,
         CASE WHEN type = 'full book' THEN usage ELSE 0 END, CASE WHEN type = 'chapter' THEN usage ELSE 0 END
  FROM muse_pieces WHERE release_date IS NOT NULL
),
metrics AS (
  SELECT v.isbn13 AS ISBN13, v.release_date, g.work_id, g.work_family_id,
         sum(gb_qty) AS gb_qty, sum(jstor_requests) AS jstor_requests, sum(oapen_requests) AS oapen_requests,
         sum(muse_book_usage) AS muse_book_usage, sum(muse_chapter_usage) AS muse_chapter_usage
  FROM vals v JOIN groups g ON g.isbn13 = v.isbn13
  GROUP BY v.isbn13, v.release_date, g.work_id, g.work_family_id
),
codes AS (SELECT DISTINCT ISBN13, unnest(list_transform(list_filter(subjects, lambda s: s.SubjectSchemeIdentifier = 'BIC_subject_category' AND s.SubjectCode IS NOT NULL), lambda s: substr(s.SubjectCode, 1, 1))) AS code FROM records)
SELECT 'publisher' AS summary, publisher, NULL AS bic_code, NULL AS published_year, release_date, count(DISTINCT ISBN13) AS unique_books,
       sum(gb_qty) AS gb_qty, sum(jstor_requests) AS jstor_requests, sum(oapen_requests) AS oapen_requests
FROM metrics JOIN records USING (ISBN13) WHERE publisher IS NOT NULL GROUP BY publisher, release_date
UNION ALL
SELECT 'year', NULL, NULL, published_year, release_date, count(DISTINCT ISBN13), sum(gb_qty), sum(jstor_requests), sum(oapen_requests)
FROM metrics JOIN records USING (ISBN13) WHERE published_year IS NOT NULL GROUP BY published_year, release_date
UNION ALL
SELECT 'subject_year', NULL, code, published_year, release_date, count(DISTINCT ISBN13), sum(gb_qty), sum(jstor_requests), sum(oapen_requests)
FROM metrics JOIN records USING (ISBN13) JOIN codes USING (ISBN13) WHERE published_year IS NOT NULL GROUP BY code, published_year, release_date
