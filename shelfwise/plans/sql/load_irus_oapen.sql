-- OAPEN rows with version and release date.
SELECT ISBN, book_title, begin_date, total_item_requests, unique_item_requests, version, release_date
FROM irus_oapen
WHERE version IS NOT NULL AND release_date IS NOT NULL
