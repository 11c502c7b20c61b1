"""Storage layer: input datasets, persisted tables and temporary storage."""
