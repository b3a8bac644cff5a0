"""Customer analytics: retention, segmentation, customer value and relationships."""
