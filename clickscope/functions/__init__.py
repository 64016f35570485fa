"""Column expressions shared by the jobs: text fields, time buckets, hashes."""
