"""Table operators over the article store: reshaping, counting and author queries."""
