"""Window, ordering and lateness operators over any DataFrame."""
