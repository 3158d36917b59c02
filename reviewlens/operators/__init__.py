"""DataFrame-to-DataFrame building blocks: documents, keys, blocked scoring, models, scoring, recommendations."""
