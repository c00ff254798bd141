"""Jobs that write output. If `output_dir` is omitted, a job writes to a new scratch directory."""
