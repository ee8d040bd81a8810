"""Load jobs for the bronze, silver and gold layers, the end-to-end pipeline, and rollback."""
