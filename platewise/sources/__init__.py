"""Reading vendor exports, landing them raw, and the catalog sources."""
