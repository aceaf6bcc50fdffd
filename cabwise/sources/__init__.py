"""Table loading, the declared trip schema, CSV in/out and the export-line parser."""
