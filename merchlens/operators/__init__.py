"""The analyses, one module per area."""
