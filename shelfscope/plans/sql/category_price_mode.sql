-- Most frequent non-NULL price per listed Category tag, ties to the lowest price.
WITH pairs AS (
  SELECT unnest(list_transform(string_split(categories, ','), lambda x: trim(x, ' '))) AS tag, CASE WHEN regexp_full_match(trim(replace(replace(replace(price, '$', ''), '€', ''), ',', '.'), ' '), '[0-9]+(\.[0-9]+)?') THEN CAST(trim(replace(replace(replace(price, '$', ''), '€', ''), ',', '.'), ' ') AS DECIMAL(18,2)) END AS price
  FROM daily_catalog
), listed AS (SELECT * FROM pairs WHERE tag IN ('Single-player', 'Achievements', 'Downloadable Content', 'Cloud Saves', 'Full controller support', 'Multi-player')),
counted AS (SELECT tag, CAST(price AS DOUBLE) AS p, COUNT(price) AS c FROM listed GROUP BY 1, 2),
ranked AS (
  SELECT tag, p, row_number() OVER (PARTITION BY tag ORDER BY c DESC, p ASC NULLS LAST) AS rn
  FROM counted
)
SELECT tag AS Category, p AS PriceFloat FROM ranked WHERE rn = 1
