"""Jobs over table folders: reports, loads and the analytics publish."""
