-- uses: store_prelude
SELECT *, CAST(round(elapsed_sec / 60) AS DOUBLE) AS elapsed_min,
       CAST(round(elapsed_sec / 3600) AS DOUBLE) AS elapsed_hr
FROM archive_timeline
