-- Per record with an ISBN13: title, subtitle, publication year and date.
SELECT ISBN13,
       coalesce(TitleDetails[1].TitleElements[1].TitleText, TitleDetails[1].TitleElements[1].TitleWithoutPrefix) AS title,
       TitleDetails[1].TitleElements[1].Subtitle AS subtitle,
       substr(list_filter(PublishingDates, lambda d: d.PublishingDateRole = 'Publication date')[1].Date, 1, 4) AS published_year,
       CASE WHEN length(list_filter(PublishingDates, lambda d: d.PublishingDateRole = 'Publication date')[1].Date) = 8 THEN CAST(try_strptime(list_filter(PublishingDates, lambda d: d.PublishingDateRole = 'Publication date')[1].Date, '%Y%m%d') AS DATE) END AS published_date
FROM onix_product WHERE ISBN13 IS NOT NULL
