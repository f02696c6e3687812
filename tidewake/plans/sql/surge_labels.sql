WITH f AS ({features}),
q AS (SELECT quantile_cont(co2_kg, 0.9) AS p90 FROM f WHERE NOT isnan(co2_kg))
SELECT f.report_id, f.imo, f.voyage_id, f.vdate, f.co2_kg,
       CAST(CASE WHEN f.co2_kg > q.p90 THEN 1 ELSE 0 END AS INTEGER) AS surge
FROM f, q
