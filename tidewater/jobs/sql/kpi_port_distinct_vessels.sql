-- uses: gold_current_state
SELECT port_name, count(DISTINCT user_id) AS vessel_visits FROM gold_current_state
GROUP BY port_name ORDER BY vessel_visits DESC, port_name ASC NULLS LAST LIMIT 20
