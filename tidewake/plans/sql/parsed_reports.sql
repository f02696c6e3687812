-- Reports whose three text measures all parse as plain decimals (or are null), as doubles.
SELECT report_id, imo, voyage_id, report_year,
       TRY_CAST(c AS DOUBLE) AS co2_kg, TRY_CAST(p AS DOUBLE) AS payload_tonnes, TRY_CAST(d AS DOUBLE) AS distance_nm,
       fuel_type, ship_type, verifier, submitted_at, remarks
FROM (
  SELECT *,
         regexp_replace(co2_kg, '^\s+|\s+$', '', 'g') AS c,
         regexp_replace(payload_tonnes, '^\s+|\s+$', '', 'g') AS p,
         regexp_replace(distance_nm, '^\s+|\s+$', '', 'g') AS d
  FROM mrv_reports
) r
WHERE (c IS NULL OR regexp_full_match(c, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?'))
  AND (p IS NULL OR regexp_full_match(p, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?'))
  AND (d IS NULL OR regexp_full_match(d, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?'))
