-- In-month sales lines, source columns unchanged.
SELECT Transaction_Date, Id, Qty, Primary_ISBN, Country_of_Sale, Publisher_Revenue, Payment_Amount, release_date
FROM google_books_sales
WHERE last_day(Transaction_Date) = release_date
