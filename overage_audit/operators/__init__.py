"""DataFrame -> DataFrame transforms of the audit: labelling, checks,
loading and reports. Each takes and returns lazy DataFrames so Catalyst
plans a whole job at once."""
