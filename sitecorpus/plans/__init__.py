"""End-to-end jobs that read from and write to storage: build, publish, load and refresh."""
