"""DataFrame-to-DataFrame operators: curation, marts, quality checks, diagnostics."""
