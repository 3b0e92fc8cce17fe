"""Jobs over an exported search cluster: typed scans, audits and merges."""
