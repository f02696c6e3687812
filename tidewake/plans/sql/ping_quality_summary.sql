SELECT CAST(timezone('UTC', "timestamp") AS DATE) AS vdate, source,
       count(*) AS "rows",
       count(*) - count(DISTINCT ping_id) AS repeats,
       sum(CASE WHEN imo IS NULL OR voyage_id IS NULL THEN 1 ELSE 0 END) AS no_key,
       sum(CASE WHEN lat = 91 OR lon = 181 THEN 1 ELSE 0 END) AS pos_na,
       sum(CASE WHEN lat IS NULL OR lon IS NULL THEN 1 ELSE 0 END) AS pos_null,
       sum(CASE WHEN speed_over_ground = 102.3 THEN 1 ELSE 0 END) AS sog_na,
       sum(CASE WHEN speed_over_ground IS NULL OR isnan(speed_over_ground) THEN 1 ELSE 0 END) AS sog_missing
FROM ais_positions
GROUP BY 1, 2
