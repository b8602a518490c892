"""DataFrame operators that take DataFrames and fitted state and return a DataFrame or new fitted state."""
