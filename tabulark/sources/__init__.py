"""Read input tables and landing files, and persist output tables and models."""
