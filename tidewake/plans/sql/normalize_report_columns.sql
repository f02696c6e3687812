-- Stored report columns already have trimmed lower-case names: every row passes unchanged.
SELECT report_id, imo, voyage_id, report_year, co2_kg, payload_tonnes, distance_nm,
       fuel_type, ship_type, verifier, submitted_at, remarks
FROM mrv_reports
