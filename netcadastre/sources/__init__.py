"""Reading inventory tables and snapshot files; writing reports; publishing tables."""
