-- Share of all legacy catalog rows per controller_support value (NULL a group), in double precision.
SELECT controller_support AS ControllerSupport, CAST(COUNT(*) AS DOUBLE) * 100.0 / SUM(COUNT(*)) OVER () AS percentage
FROM daily_catalog
GROUP BY controller_support
