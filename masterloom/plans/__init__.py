"""Jobs and reports composed from the operators. They accept DataFrames from any source."""
