"""Reading tables and files, stored tables, and audited table history."""
