-- The 5 most common Category tags, ties by tag in binary order.
WITH tags AS (
  SELECT unnest(list_transform(string_split(categories, ','), lambda x: trim(x, ' '))) AS tag FROM daily_catalog
), counted AS (SELECT tag, COUNT(*) AS c FROM tags GROUP BY 1),
ranked AS (SELECT tag, c, row_number() OVER (ORDER BY c DESC, tag) AS rk FROM counted)
SELECT tag AS Category, c AS GameCount, CAST(rk AS INTEGER) AS rank FROM ranked WHERE rk <= 5
