"""Column expressions shared by the jobs: time arithmetic and text rendering."""
