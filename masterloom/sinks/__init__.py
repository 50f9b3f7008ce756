"""Output sinks. Each writes to one subdirectory of the output root and never deletes files."""
