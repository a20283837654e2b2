SELECT eISBN AS isbn13, max(Book_Title) AS Book_Title, max(Book_ID) AS Book_ID, max(Authors) AS Authors,
       max(ISBN) AS ISBN, max(Copyright_Year) AS Copyright_Year, max(Disciplines) AS Disciplines
FROM jstor_country WHERE eISBN IS NOT NULL GROUP BY eISBN
