WITH e AS (SELECT ISBN, release_date, unnest(country) AS c FROM irus_oapen WHERE ISBN IS NOT NULL)
SELECT ISBN AS isbn13, release_date, c.name AS name, max(c.code) AS code,
       sum(c.title_requests) AS title_requests, sum(c.total_item_investigations) AS total_item_investigations,
       sum(c.total_item_requests) AS total_item_requests, sum(c.unique_item_investigations) AS unique_item_investigations,
       sum(c.unique_item_requests) AS unique_item_requests
FROM e GROUP BY ISBN, release_date, c.name
