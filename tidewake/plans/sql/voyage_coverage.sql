WITH r AS (
  SELECT DISTINCT imo, voyage_id FROM mrv_reports WHERE imo IS NOT NULL AND voyage_id IS NOT NULL
), t AS (
  SELECT imo, voyage_id, count(*) AS pings FROM ais_positions
  WHERE imo IS NOT NULL AND voyage_id IS NOT NULL GROUP BY 1, 2
)
SELECT coalesce(r.imo, t.imo) AS imo, coalesce(r.voyage_id, t.voyage_id) AS voyage_id,
       CASE WHEN r.imo IS NULL THEN 'no_report' ELSE 'no_track' END AS status,
       coalesce(t.pings, 0) AS pings
FROM r FULL OUTER JOIN t ON r.imo = t.imo AND r.voyage_id = t.voyage_id
WHERE r.imo IS NULL OR t.imo IS NULL
