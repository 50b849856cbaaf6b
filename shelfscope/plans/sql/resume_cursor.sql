-- Greatest non-NULL app_id of the legacy catalog, 0 when there is none.
SELECT COALESCE(MAX(app_id), 0)::BIGINT AS cursor FROM daily_catalog
