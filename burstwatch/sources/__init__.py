"""Reading stored tables and streams, and writing the library's outputs."""
