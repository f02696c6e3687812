-- One row per vessel, voyage and UTC day: mean speed (NaN skipped) and median position.
SELECT imo, voyage_id, CAST(timezone('UTC', "timestamp") AS DATE) AS vdate,
       avg(CASE WHEN isnan(speed_over_ground) THEN NULL ELSE speed_over_ground END) AS avg_speed_knots,
       quantile_cont(lat, 0.5) AS lat,
       quantile_cont(lon, 0.5) AS lon
FROM ais_positions
WHERE imo IS NOT NULL AND voyage_id IS NOT NULL AND "timestamp" IS NOT NULL
GROUP BY 1, 2, 3
