SELECT * FROM claims
WHERE id IS NOT NULL AND npi IS NOT NULL AND ndc IS NOT NULL AND ts IS NOT NULL
  AND isfinite(price) AND isfinite(quantity)
