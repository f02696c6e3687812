WITH f AS ({features}),
long AS (
  SELECT 'avg_speed_knots' AS feature, avg_speed_knots AS v FROM f UNION ALL
  SELECT 'precip_mm_per_h', precip_mm_per_h FROM f UNION ALL
  SELECT 'wind_speed_m_s', wind_speed_m_s FROM f UNION ALL
  SELECT 'eeoi', eeoi FROM f UNION ALL
  SELECT 'co2_kg', co2_kg FROM f
), clean AS (
  SELECT feature, CASE WHEN isnan(v) THEN NULL ELSE v END AS v FROM long
)
SELECT feature, count(v) AS n, count(*) - count(v) AS nulls,
       quantile_cont(v, 0.5) AS median, quantile_cont(v, 0.9) AS p90
FROM clean GROUP BY feature
