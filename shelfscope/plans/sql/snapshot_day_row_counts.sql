-- Rows, distinct products and greatest id per legacy snapshot day.
SELECT snapshot_date, COUNT(*) AS rows, COUNT(DISTINCT app_id) AS products, MAX(app_id) AS max_app_id
FROM daily_catalog GROUP BY snapshot_date
