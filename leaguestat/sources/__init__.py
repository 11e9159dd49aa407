"""Reading league tables and writing table snapshots."""
