"""Generic table operators, independent of the flight schema. Each takes DataFrames and column names."""
