-- Share of legacy catalog rows that carry any DRM notice.
SELECT CASE WHEN COUNT(*) > 0 THEN CAST(COUNT(drm) AS DOUBLE) * 100.0 / COUNT(*) END AS DRM_Percentage
FROM daily_catalog
