-- Legacy rows broken by unquoted commas or line breaks, with the first rule they break.
SELECT app_id, snapshot_date, rule FROM (
  SELECT app_id, snapshot_date,
    CASE
      WHEN app_id IS NULL THEN 'bad_id'
      WHEN (windows_compatible IS NOT NULL AND windows_compatible NOT IN ('true', 'false'))
        OR (mac_compatible IS NOT NULL AND mac_compatible NOT IN ('true', 'false'))
        OR (linux_compatible IS NOT NULL AND linux_compatible NOT IN ('true', 'false')) THEN 'bad_flag'
      WHEN product_type IS NULL THEN 'no_type'
      WHEN header_image IS NOT NULL AND NOT starts_with(header_image, 'http') THEN 'bad_image'
    END AS rule
  FROM daily_catalog
) WHERE rule IS NOT NULL
