"""Table loading, declared schemas, and file readers and writers."""
