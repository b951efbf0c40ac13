"""Sources and sinks for reading operational tables and writing warehouse tables."""
