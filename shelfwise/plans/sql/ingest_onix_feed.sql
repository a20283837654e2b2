WITH feed AS (SELECT *, row_number() OVER () AS rid FROM onix_feed),
names AS (SELECT map(list(field || ':' || code), list(name)) AS m FROM onix_codes),
related AS (
  SELECT rid, generate_subscripts(RelatedMaterial.RelatedProduct, 1) AS entry, unnest(RelatedMaterial.RelatedProduct) AS r FROM feed
),
ids AS (
  SELECT rid, entry, r.ProductRelationCode AS code, generate_subscripts(r.ProductIdentifier, 1) AS pos, unnest(r.ProductIdentifier) AS i
  FROM related
),
products AS (
  SELECT rid, entry, code, i.IDValue AS v, min(pos) AS pos, bool_or(i.ProductIDType = '15') AS isbn, bool_or(i.ProductIDType = '03') AS gtin,
         bool_or(i.ProductIDType = '06') AS doi, bool_or(i.ProductIDType = '01') AS pid
  FROM ids WHERE i.IDValue IS NOT NULL AND i.ProductIDType IN ('15', '03', '06', '01') GROUP BY ALL
),
lists AS (
  SELECT rid, list(struct_pack(
           ProductRelationCodes := [m['ProductRelationCode:' || code]], ISBN13 := CASE WHEN isbn THEN v END,
           GTIN_13 := CASE WHEN gtin THEN v END, DOI := CASE WHEN doi THEN v END, PID_Proprietary := CASE WHEN pid THEN v END
         ) ORDER BY entry, pos) AS RelatedProducts
  FROM products, names GROUP BY rid
)
SELECT RecordReference,
  list_filter(ProductIdentifier, lambda i: i.ProductIDType = '15')[1].IDValue AS ISBN13,
  list_filter(ProductIdentifier, lambda i: i.ProductIDType = '03')[1].IDValue AS GTIN_13,
  list_filter(ProductIdentifier, lambda i: i.ProductIDType = '01')[1].IDValue AS PID_Proprietary,
  list_filter(ProductIdentifier, lambda i: i.ProductIDType = '06')[1].IDValue AS Doi,
  DescriptiveDetail.ProductForm AS ProductForm, DescriptiveDetail.EditionNumber AS EditionNumber,
  coalesce(list_transform(DescriptiveDetail.TitleDetail, lambda t: struct_pack(TitleElements := coalesce(t.TitleElement, []))), []) AS TitleDetails,
  coalesce(list_transform(PublishingDetail.PublishingDate, lambda d: struct_pack(
    PublishingDateRole := m['PublishingDateRole:' || d.PublishingDateRole], Date := d.Date)), []) AS PublishingDates,
  coalesce(list_transform(DescriptiveDetail.Subject, lambda s: struct_pack(
    SubjectSchemeIdentifier := m['SubjectSchemeIdentifier:' || s.SubjectSchemeIdentifier], SubjectCode := s.SubjectCode,
    SubjectHeadingText := coalesce(s.SubjectHeadingText, []))), []) AS Subjects,
  coalesce(list_transform(DescriptiveDetail.Contributor, lambda c: struct_pack(
    PersonName := c.PersonName, PersonNameInverted := c.PersonNameInverted, NamesBeforeKey := c.NamesBeforeKey, KeyNames := c.KeyNames,
    ORCID := list_filter(c.NameIdentifier, lambda i: i.NameIDType = '21')[1].IDValue)), []) AS Contributors,
  coalesce(list_transform(PublishingDetail.Publisher, lambda p: struct_pack(
    PublisherName := p.PublisherName, PublishingRole := m['PublishingRole:' || p.PublishingRole])), []) AS Publishers,
  coalesce(list_transform(RelatedMaterial.RelatedWork, lambda w: struct_pack(
    WorkRelationCode := m['WorkRelationCode:' || w.WorkRelationCode],
    WorkIdentifiers := coalesce(list_transform(w.WorkIdentifier, lambda i: struct_pack(
      WorkIDType := m['WorkIDType:' || i.WorkIDType], IDValue := i.IDValue)), []))), []) AS RelatedWorks,
  coalesce(RelatedProducts, []) AS RelatedProducts
FROM feed LEFT JOIN lists USING (rid), names
