"""Reading the loan tables with declared schemas, and writing result tables."""
