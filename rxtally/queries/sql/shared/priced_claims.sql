SELECT *, price / quantity AS unit_price FROM valid_claims WHERE price > 0 AND quantity > 0
