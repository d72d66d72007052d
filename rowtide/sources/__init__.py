"""Reading and writing at the edges: message logs, landed tables, catalog and keyed tables."""
