"""Sources and sinks: landed responses, live fetching, and the warehouse tables."""
