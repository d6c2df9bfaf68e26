"""End-to-end jobs, from input directories to stored results. Each is safe to interrupt and rerun."""
