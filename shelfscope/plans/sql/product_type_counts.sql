-- Legacy catalog rows per product type.
SELECT product_type AS ProductType, COUNT(*) AS Count
FROM daily_catalog
GROUP BY 1
