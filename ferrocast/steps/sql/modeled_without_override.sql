-- uses: crude_steel_forecast
SELECT * EXCLUDE (method) FROM crude_steel_forecast WHERE method = 'modeled'
