-- Legacy catalog rows per release year (NULL a group).
SELECT CAST(year(CASE WHEN regexp_full_match(release_date, '[0-9]{1,2} (Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec), [0-9]{4}') THEN CAST(try_strptime(release_date, '%d %b, %Y') AS DATE) END) AS INTEGER) AS ReleaseYear, COUNT(*) AS GamesReleased
FROM daily_catalog
GROUP BY 1
