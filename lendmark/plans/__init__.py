"""Ready-to-run jobs: each reads a folder of stored tables and returns its result."""
