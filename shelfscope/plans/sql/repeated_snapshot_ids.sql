-- Ids written more than once across the legacy snapshots.
SELECT app_id, COUNT(*) AS rows, COUNT(DISTINCT snapshot_date) AS days,
       MIN(snapshot_date) AS first_day, MAX(snapshot_date) AS last_day,
       COUNT(DISTINCT daily_catalog) = 1 AS identical
FROM daily_catalog
WHERE app_id IS NOT NULL
GROUP BY app_id
HAVING COUNT(*) > 1
