"""Order-level jobs: value distributions, sequencing, browsing and field cleanup."""
