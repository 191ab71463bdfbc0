-- uses: yearly_tonnage_change
SELECT * EXCLUDE (change),
       if(crude_steel_tons_thousands > change, change::DOUBLE / (crude_steel_tons_thousands - change), NULL) AS growth
FROM yearly_tonnage_change
