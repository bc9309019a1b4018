SELECT * FROM pharmacies WHERE chain IS NOT NULL AND npi IS NOT NULL
