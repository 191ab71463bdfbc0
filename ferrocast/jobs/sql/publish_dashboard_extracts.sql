-- uses: global_steel_dashboard
SELECT * FROM global_steel_dashboard
