"""DataFrame operators.  Each takes and returns DataFrames and works on batch or stream input."""
