"""Reading tables, delimited files and workbooks, and saving results."""
