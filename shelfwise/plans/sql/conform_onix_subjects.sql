-- Per record with an ISBN13: subject codes by scheme and cleaned keywords.
SELECT ISBN13,
       list_transform(list_filter(coalesce(Subjects, []), lambda s: s.SubjectSchemeIdentifier = 'BIC_subject_category' AND s.SubjectCode IS NOT NULL), lambda s: s.SubjectCode) AS bic,
       list_transform(list_filter(coalesce(Subjects, []), lambda s: s.SubjectSchemeIdentifier = 'BISAC_Subject_Heading' AND s.SubjectCode IS NOT NULL), lambda s: s.SubjectCode) AS bisac,
       list_transform(list_filter(coalesce(Subjects, []), lambda s: s.SubjectSchemeIdentifier = 'Thema_subject_category' AND s.SubjectCode IS NOT NULL), lambda s: s.SubjectCode) AS thema,
       list_filter(list_transform(string_split(coalesce(CASE WHEN len(list_filter(coalesce(Subjects, []), lambda s: s.SubjectSchemeIdentifier = 'Keywords')) > 0 THEN translate(array_to_string(flatten(list_transform(list_filter(coalesce(Subjects, []), lambda s: s.SubjectSchemeIdentifier = 'Keywords'), lambda s: coalesce(s.SubjectHeadingText, []))), ';'), ',:', ';;') END, ''), ';'),
                                  lambda p: lower(trim(p))), lambda p: length(p) > 0) AS keywords
FROM onix_product WHERE ISBN13 IS NOT NULL
