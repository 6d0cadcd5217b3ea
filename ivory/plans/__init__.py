"""End-to-end plans: preparation, valuation and the table writes built on them."""
