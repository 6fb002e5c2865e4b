"""Sources and sinks: landed tables, listing workbooks, response files and the
stored price table."""
