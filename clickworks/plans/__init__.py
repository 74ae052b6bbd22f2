"""End-to-end jobs, and the same jobs over a folder of the standard tables."""
