"""Domain-agnostic `DataFrame -> DataFrame` transformations."""
