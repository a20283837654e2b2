-- JSTOR rows carrying every required field.
SELECT Country_Name, Book_Title, ISBN, eISBN, Usage_Type, Usage_Month, Total_Item_Requests, release_date
FROM jstor_country
WHERE Book_Title IS NOT NULL AND Disciplines IS NOT NULL AND Usage_Month IS NOT NULL AND release_date IS NOT NULL
