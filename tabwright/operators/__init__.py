"""DataFrame operators grouped by family; each takes and returns DataFrames or Columns."""
