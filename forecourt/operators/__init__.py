"""DataFrame transformations. Each takes DataFrames and returns a DataFrame, independent of where the data is stored."""
