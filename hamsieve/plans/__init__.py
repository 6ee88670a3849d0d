"""End-to-end jobs that read input, apply operators and models, and write to an output directory."""
