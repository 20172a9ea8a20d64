-- uses: kpi_performance, gold_current_state
SELECT g.port_name, CAST(p.estimated_arrival_timestamp AS DATE) AS arrival_date, count(*) AS vessels,
       avg(p.estimated_hours_to_destination) AS mean_hours,
       count(*) FILTER (WHERE p.eta_vs_estimated_days_diff > 0) AS early_vessels
FROM kpi_performance p JOIN gold_current_state g ON p.unique_row_id = g.unique_row_id
WHERE g.port_name IS NOT NULL GROUP BY 1, 2
