-- Mean non-NULL price per listed Genre tag: exact decimal sum divided in double.
WITH pairs AS (
  SELECT unnest(list_transform(string_split(genres, ','), lambda x: trim(x, ' '))) AS tag, CASE WHEN regexp_full_match(trim(replace(replace(replace(price, '$', ''), '€', ''), ',', '.'), ' '), '[0-9]+(\.[0-9]+)?') THEN CAST(trim(replace(replace(replace(price, '$', ''), '€', ''), ',', '.'), ' ') AS DECIMAL(18,2)) END AS price
  FROM daily_catalog
), listed AS (SELECT * FROM pairs WHERE tag IN ('Indie', 'Action', 'Casual', 'Adventure', 'Simulation', 'RPG', 'Strategy', 'Sports'))
SELECT tag AS Genre, CASE WHEN COUNT(price) > 0 THEN CAST(SUM(price) AS DOUBLE) / COUNT(price) END AS GenrePriceAvg
FROM listed GROUP BY 1
