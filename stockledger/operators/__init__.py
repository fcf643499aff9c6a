"""DataFrame -> DataFrame operators over the inventory tables (no side effects)."""
