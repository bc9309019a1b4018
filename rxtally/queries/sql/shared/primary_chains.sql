SELECT npi, min(chain) AS chain FROM valid_pharmacies GROUP BY npi
