"""Sources: tables, landed files, line feeds and message logs."""
