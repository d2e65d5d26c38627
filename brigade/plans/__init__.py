"""The jobs: one function of (spark, data_dir) per report, load, correction or run, each returning a DataFrame."""
