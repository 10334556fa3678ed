"""Text processing for posts: ticker linking and sentiment scoring."""
