"""End-to-end batch jobs that read input paths and write to an output directory."""
