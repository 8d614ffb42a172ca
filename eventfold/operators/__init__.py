"""DataFrame-to-DataFrame transforms; they accept batch and streaming input."""
