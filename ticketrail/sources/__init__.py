"""Read warehouse tables and item files, write outputs and materialize intermediate tables."""
