"""End-to-end plans that compose the operators into study runs."""
