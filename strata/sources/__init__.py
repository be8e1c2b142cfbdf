"""Sources and sinks: landed tables, CSV landing files, stored layer tables."""
