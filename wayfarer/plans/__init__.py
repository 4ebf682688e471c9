"""Jobs of (spark, data_dir) returning DataFrames, with reference SQL where SQL can state the result."""
