SELECT imo, voyage_id, report_year, ship_type,
       co2_kg / (payload_tonnes * distance_nm + 1e-9) AS eeoi
FROM ({latest_reports}) lr
