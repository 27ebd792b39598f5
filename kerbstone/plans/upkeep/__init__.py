"""Map maintenance jobs: merging extracts, applying edits and exporting smaller extracts."""
