SELECT * FROM pharmacy_updates WHERE chain IS NOT NULL AND npi IS NOT NULL AND ts IS NOT NULL
