"""End-to-end jobs that compose operators with their input and output datasets."""
