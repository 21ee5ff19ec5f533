"""End-to-end replication plans built from the operators."""
