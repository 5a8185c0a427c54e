"""Relational building blocks: line parsing, mergeable summaries, first-seen numbering."""
