"""Reading sources under declared schemas and writing tables, snapshots and exports."""
