"""Preparing text collections for language-model training: classifiers,
duplicate removal, mixing, packing, token files, web archives and vector search."""
