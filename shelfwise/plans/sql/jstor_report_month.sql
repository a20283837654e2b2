-- Usage months reported by each JSTOR release.
SELECT release_date,
       min(Usage_Month) AS first_month,
       max(Usage_Month) AS last_month,
       count(DISTINCT Usage_Month) AS n_months,
       count(DISTINCT Usage_Month) = 1 AS single,
       coalesce(count(DISTINCT Usage_Month) = 1
                AND last_day(CAST(try_strptime(min(Usage_Month) || '-01', '%Y-%m-%d') AS DATE)) = release_date,
                false) AS matches_release
FROM jstor_country
GROUP BY release_date
