-- Legacy catalog rows per stored (Windows, Mac, Linux) flag texts.
SELECT windows_compatible AS WindowsCompatible, mac_compatible AS MacCompatible,
       linux_compatible AS LinuxCompatible, COUNT(*) AS CompatibleGames
FROM daily_catalog
GROUP BY 1, 2, 3
