"""Column expressions: exact arithmetic, measures, calendar keys, ratings and labels."""
