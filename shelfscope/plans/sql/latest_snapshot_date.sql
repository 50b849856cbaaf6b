-- Newest valid snapshot day among files named daily/snapshot_<yyyy-MM-dd>.csv.
SELECT MAX(TRY_CAST(try_strptime(regexp_extract(path, '(^|/)daily/snapshot_([0-9]{4}-[0-9]{2}-[0-9]{2})\.csv$', 2), '%Y-%m-%d') AS DATE)) AS latest_date
FROM snapshot_files
WHERE regexp_matches(path, '(^|/)daily/snapshot_([0-9]{4}-[0-9]{2}-[0-9]{2})\.csv$')
