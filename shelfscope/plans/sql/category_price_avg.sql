-- Mean non-NULL price per listed Category tag: exact decimal sum divided in double.
WITH pairs AS (
  SELECT unnest(list_transform(string_split(categories, ','), lambda x: trim(x, ' '))) AS tag, CASE WHEN regexp_full_match(trim(replace(replace(replace(price, '$', ''), '€', ''), ',', '.'), ' '), '[0-9]+(\.[0-9]+)?') THEN CAST(trim(replace(replace(replace(price, '$', ''), '€', ''), ',', '.'), ' ') AS DECIMAL(18,2)) END AS price
  FROM daily_catalog
), listed AS (SELECT * FROM pairs WHERE tag IN ('Single-player', 'Achievements', 'Downloadable Content', 'Cloud Saves', 'Full controller support', 'Multi-player'))
SELECT tag AS Category, CASE WHEN COUNT(price) > 0 THEN CAST(SUM(price) AS DOUBLE) / COUNT(price) END AS CategoryPriceAvg
FROM listed GROUP BY 1
