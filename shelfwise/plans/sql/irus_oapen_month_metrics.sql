SELECT ISBN AS isbn13, release_date, max(version) AS version,
       sum(title_requests) AS title_requests, sum(total_item_investigations) AS total_item_investigations,
       sum(total_item_requests) AS total_item_requests, sum(unique_item_investigations) AS unique_item_investigations,
       sum(unique_item_requests) AS unique_item_requests
FROM irus_oapen WHERE ISBN IS NOT NULL GROUP BY ISBN, release_date
