"""Reading raw tables and landed CSV lines; writing warehouse tables."""
