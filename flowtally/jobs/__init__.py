"""End-to-end jobs that read input, run operators and models, and write results to a folder."""
