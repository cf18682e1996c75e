"""End-to-end jobs: ETL with its gate, warehouse rebuilds, reports."""
