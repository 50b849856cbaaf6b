-- Legacy catalog rows per exact price value (NULL a group).
SELECT CAST(CASE WHEN regexp_full_match(trim(replace(replace(replace(price, '$', ''), '€', ''), ',', '.'), ' '), '[0-9]+(\.[0-9]+)?') THEN CAST(trim(replace(replace(replace(price, '$', ''), '€', ''), ',', '.'), ' ') AS DECIMAL(18,2)) END AS DOUBLE) AS PriceFloat, COUNT(*) AS GamesPrice
FROM daily_catalog
GROUP BY 1
