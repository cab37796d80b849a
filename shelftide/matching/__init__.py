"""Entity resolution for product listings. SKUs embed their source, so they never match across sources."""
