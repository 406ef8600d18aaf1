"""Table schemas, readers, loaders, the JDBC bridge and file exports."""
