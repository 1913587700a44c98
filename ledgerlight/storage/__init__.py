"""Storage for published tables, and for intermediate tables in the cluster's shared directory."""
