"""Column expressions: labels, cleaning, UTC calendar keys, bins and score scaling."""
