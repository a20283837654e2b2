-- Per record with keyword subjects: all keyword headings joined with ';'.
SELECT RecordReference, ISBN13, translate(array_to_string(flatten(list_transform(list_filter(coalesce(Subjects, []), lambda s: s.SubjectSchemeIdentifier = 'Keywords'), lambda s: coalesce(s.SubjectHeadingText, []))), ';'), ',:', ';;') AS keywords
FROM onix_product WHERE len(list_filter(coalesce(Subjects, []), lambda s: s.SubjectSchemeIdentifier = 'Keywords')) > 0
