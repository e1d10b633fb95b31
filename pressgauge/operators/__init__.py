"""Domain-agnostic DataFrame operators that take column names and grouping keys as arguments."""
