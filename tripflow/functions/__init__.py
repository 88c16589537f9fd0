"""Column-expression builders: pure `Column -> Column` helpers that stay in codegen."""
