"""Reading the stored tables and the request log, and writing results."""
