"""Jobs and reports over the court tables, each a function of (spark, data_dir)."""
