"""Table builders, enrichment, reports and checks composed from the operators."""
