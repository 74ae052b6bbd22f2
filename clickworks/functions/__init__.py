"""Column expressions: ids, posteriors, scores, JSON value checks and seeded draws."""
