"""Row operators: typed series, catalogue, pairing, cleaning and curtailment."""
