"""Task tracker data warehouse: load jobs, four SQL views and additional reports."""
