"""Reports and end-to-end jobs over one folder of raw tables."""
