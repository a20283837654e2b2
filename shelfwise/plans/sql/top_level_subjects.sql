-- Per record with an ISBN13: distinct top-level codes per scheme, first-seen order.
SELECT ISBN13,
       list_filter(list_transform(list_transform(list_filter(coalesce(Subjects, []), lambda s: s.SubjectSchemeIdentifier = 'BIC_subject_category' AND s.SubjectCode IS NOT NULL), lambda s: s.SubjectCode), lambda x: substr(x, 1, 1)), lambda x, i: list_position(list_transform(list_transform(list_filter(coalesce(Subjects, []), lambda s: s.SubjectSchemeIdentifier = 'BIC_subject_category' AND s.SubjectCode IS NOT NULL), lambda s: s.SubjectCode), lambda x: substr(x, 1, 1)), x) = i) AS bic_top,
       list_filter(list_transform(list_transform(list_filter(coalesce(Subjects, []), lambda s: s.SubjectSchemeIdentifier = 'BISAC_Subject_Heading' AND s.SubjectCode IS NOT NULL), lambda s: s.SubjectCode), lambda x: substr(x, 1, 3)), lambda x, i: list_position(list_transform(list_transform(list_filter(coalesce(Subjects, []), lambda s: s.SubjectSchemeIdentifier = 'BISAC_Subject_Heading' AND s.SubjectCode IS NOT NULL), lambda s: s.SubjectCode), lambda x: substr(x, 1, 3)), x) = i) AS bisac_top,
       list_filter(list_transform(list_transform(list_filter(coalesce(Subjects, []), lambda s: s.SubjectSchemeIdentifier = 'Thema_subject_category' AND s.SubjectCode IS NOT NULL), lambda s: s.SubjectCode), lambda x: substr(x, 1, 1)), lambda x, i: list_position(list_transform(list_transform(list_filter(coalesce(Subjects, []), lambda s: s.SubjectSchemeIdentifier = 'Thema_subject_category' AND s.SubjectCode IS NOT NULL), lambda s: s.SubjectCode), lambda x: substr(x, 1, 1)), x) = i) AS thema_top
FROM onix_product WHERE ISBN13 IS NOT NULL
