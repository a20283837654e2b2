SELECT Country_Name, release_date, count(DISTINCT eISBN) AS n_books, count(*) AS n_rows
FROM jstor_country
WHERE eISBN IS NOT NULL AND Country_Name IS NOT NULL
GROUP BY Country_Name, release_date
