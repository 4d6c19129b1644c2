"""Jobs: each module builds DataFrames from source tables and, where the job loads or publishes, writes them."""
