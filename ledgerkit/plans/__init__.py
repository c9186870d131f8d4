"""Report jobs. Each is a function of a session and the folder holding the source extracts."""
