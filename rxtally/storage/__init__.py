"""Storage for scratch tables, published reports and incrementally updated tables."""
