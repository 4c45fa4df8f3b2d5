"""Table operators that take DataFrames and return DataFrames or small sets of fitted parameters."""
