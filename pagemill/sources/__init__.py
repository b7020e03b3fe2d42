"""Sources: captured tables read with declared schemas, and live HTTP fetching."""
