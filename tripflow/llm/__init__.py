"""Preparing web text for language-model training: filters, de-duplication,
decontamination, mixing and sharding of a ``documents`` table, and main-text
extraction and URL filtering of a ``pages`` table."""
