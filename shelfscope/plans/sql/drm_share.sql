-- Share of all legacy catalog rows per drm value (NULL a group), in double precision.
SELECT drm AS DRM, CAST(COUNT(*) AS DOUBLE) * 100.0 / SUM(COUNT(*)) OVER () AS DRM_Percentage
FROM daily_catalog
GROUP BY drm
