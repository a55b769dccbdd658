"""Writers: catalog tables, files, JSON arrays, workbooks and JDBC."""
