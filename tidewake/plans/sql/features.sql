-- Parsed reports x voyage-days x exact-match daily weather, with EEOI.
SELECT pr.report_id, pr.imo, pr.voyage_id, pr.report_year, pr.co2_kg, pr.payload_tonnes, pr.distance_nm,
       pr.fuel_type, pr.ship_type, pr.verifier, pr.submitted_at, pr.remarks,
       vd.vdate, vd.avg_speed_knots, vd.lat, vd.lon,
       w.date, w.wind_speed_m_s, w.precip_mm_per_h, w.wave_height_m,
       pr.co2_kg / (pr.payload_tonnes * pr.distance_nm + 1e-9) AS eeoi
FROM ({parsed_reports}) pr
LEFT JOIN ({voyage_days}) vd ON pr.imo = vd.imo AND pr.voyage_id = vd.voyage_id
LEFT JOIN weather_daily w ON w.date = vd.vdate AND w.lat = vd.lat AND w.lon = vd.lon
