"""Reading and writing: table schemas, the table store, JSON and CSV files, and JDBC."""
