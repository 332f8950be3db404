"""Common Spark utilities: session setup, shared storage, and skew-tolerant joins and rankings."""
