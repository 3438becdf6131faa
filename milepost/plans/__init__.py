"""Domain transformations that take and return DataFrames without publishing any output."""
