"""End-to-end plans composed from the operators: the enriched view, exports and message enrichment."""
