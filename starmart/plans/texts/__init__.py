"""Text analytics for posts and product reviews."""
