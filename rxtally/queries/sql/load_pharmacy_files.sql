SELECT * FROM loaded_pharmacies
