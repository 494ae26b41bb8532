"""Operators for preparing language-model training text: filtering, de-duplication,
scanning, token counts, token files, packing and sharding."""
