"""Storage-agnostic operators that take and return DataFrames."""
