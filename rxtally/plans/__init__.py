"""End-to-end batch jobs that read and validate input, report rejected data, and write results."""
