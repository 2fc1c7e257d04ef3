"""Jobs that chain sources, operators and sinks, and the table-folder entry points."""
