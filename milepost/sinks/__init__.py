"""Writers for marts, snapshots and relational databases."""
