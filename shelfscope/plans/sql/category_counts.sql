-- Tag occurrences of categories in the legacy catalog, split at ',' and trimmed.
WITH tags AS (
  SELECT unnest(list_transform(string_split(categories, ','), lambda x: trim(x, ' '))) AS tag
  FROM daily_catalog
)
SELECT tag AS Category, COUNT(*) AS GameCount FROM tags GROUP BY 1
