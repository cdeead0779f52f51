"""ETL jobs that populate each layer of the warehouse."""
