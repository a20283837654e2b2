WITH r AS (SELECT * FROM item_reports WHERE partner = 'irus_fulcrum' AND ISBN IS NOT NULL),
totals AS (
  SELECT ISBN AS isbn13, release_date, sum(total_item_investigations) AS total_item_investigations, sum(total_item_requests) AS total_item_requests,
         sum(unique_item_investigations) AS unique_item_investigations, sum(unique_item_requests) AS unique_item_requests
  FROM r GROUP BY ISBN, release_date
),
c AS (
  SELECT ISBN AS isbn13, release_date, c.name AS name, max(c.code) AS code, sum(c.total_item_investigations) AS a, sum(c.total_item_requests) AS b,
         sum(c.unique_item_investigations) AS d, sum(c.unique_item_requests) AS e
  FROM (SELECT *, unnest(country) AS c FROM r) GROUP BY ISBN, release_date, c.name
),
lists AS (
  SELECT isbn13, release_date, list(struct_pack(name := name, code := code, total_item_investigations := a, total_item_requests := b,
    unique_item_investigations := d, unique_item_requests := e) ORDER BY name NULLS FIRST) AS country
  FROM c GROUP BY isbn13, release_date
)
SELECT totals.*, lists.country FROM totals LEFT JOIN lists USING (isbn13, release_date)
