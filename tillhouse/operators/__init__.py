"""DataFrame-to-DataFrame operators: cleaning, checks, warehouse and analytics."""
