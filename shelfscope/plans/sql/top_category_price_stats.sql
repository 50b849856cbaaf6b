-- Mean, exact median and mode price of the 5 most common Category tags.
WITH pairs AS (
  SELECT unnest(list_transform(string_split(categories, ','), lambda x: trim(x, ' '))) AS tag, CASE WHEN regexp_full_match(trim(replace(replace(replace(price, '$', ''), '€', ''), ',', '.'), ' '), '[0-9]+(\.[0-9]+)?') THEN CAST(trim(replace(replace(replace(price, '$', ''), '€', ''), ',', '.'), ' ') AS DECIMAL(18,2)) END AS price
  FROM daily_catalog
), counted AS (SELECT tag, COUNT(*) AS c FROM pairs GROUP BY 1),
ranked AS (SELECT tag, c, row_number() OVER (ORDER BY c DESC, tag) AS rk FROM counted),
top AS (SELECT * FROM ranked WHERE rk <= 5),
freq AS (SELECT tag, CAST(price AS DOUBLE) AS p, COUNT(price) AS n FROM pairs WHERE tag IN (SELECT tag FROM top) GROUP BY 1, 2),
modes AS (
  SELECT tag, p FROM (
    SELECT tag, p, row_number() OVER (PARTITION BY tag ORDER BY n DESC, p ASC NULLS LAST) AS rn FROM freq
  ) WHERE rn = 1
),
stats AS (
  SELECT tag,
         CASE WHEN COUNT(price) > 0 THEN CAST(SUM(price) AS DOUBLE) / COUNT(price) END AS avg_p,
         quantile_cont(CAST(price AS DOUBLE), 0.5) AS med_p
  FROM pairs WHERE tag IN (SELECT tag FROM top) GROUP BY 1
)
SELECT top.tag AS Category, top.c AS GameCount, CAST(top.rk AS INTEGER) AS rank,
       stats.avg_p AS PriceAvg, stats.med_p AS PriceMedian, modes.p AS PriceMode
FROM top LEFT JOIN stats USING (tag) LEFT JOIN modes USING (tag)
