-- Exact interpolated median of the non-NULL prices per listed Genre tag.
WITH pairs AS (
  SELECT unnest(list_transform(string_split(genres, ','), lambda x: trim(x, ' '))) AS tag, CASE WHEN regexp_full_match(trim(replace(replace(replace(price, '$', ''), '€', ''), ',', '.'), ' '), '[0-9]+(\.[0-9]+)?') THEN CAST(trim(replace(replace(replace(price, '$', ''), '€', ''), ',', '.'), ' ') AS DECIMAL(18,2)) END AS price
  FROM daily_catalog
), listed AS (SELECT * FROM pairs WHERE tag IN ('Indie', 'Action', 'Casual', 'Adventure', 'Simulation', 'RPG', 'Strategy', 'Sports'))
SELECT tag AS Genre, quantile_cont(CAST(price AS DOUBLE), 0.5) AS GenrePriceMedian
FROM listed GROUP BY 1
