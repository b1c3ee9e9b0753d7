"""Raw replica readers, object contracts, table writes and descriptions."""
