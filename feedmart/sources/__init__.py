"""Sources and sinks: warehouse tables, landed deliveries, staging, archives and JDBC."""
