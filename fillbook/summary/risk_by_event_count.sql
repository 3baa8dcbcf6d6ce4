-- uses: risk_mart
SELECT row_number() OVER (ORDER BY total_risk_events DESC, entry) AS list_position, * FROM risk_mart entry
