"""Writing and reading the published history."""
