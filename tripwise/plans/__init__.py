"""Named jobs: each function takes (spark, data_dir) plus optional parameters, reads the
tables it needs from ``data_dir`` and returns the result DataFrame (lazily, except where a
job must write before it can answer)."""
