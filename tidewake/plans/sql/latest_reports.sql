-- The latest parsed report per (imo, voyage_id); ties go to the higher report_id.
SELECT * FROM ({parsed_reports}) pr
WHERE imo IS NOT NULL AND voyage_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY imo, voyage_id ORDER BY submitted_at DESC, report_id DESC) = 1
