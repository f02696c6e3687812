SELECT vd.imo, vd.voyage_id, vd.vdate, vd.lat, vd.lon, w.date,
       w.wind_speed_m_s, w.precip_mm_per_h, w.wave_height_m
FROM ({voyage_days}) vd
LEFT JOIN weather_daily w ON w.date = vd.vdate AND w.lat = vd.lat AND w.lon = vd.lon
