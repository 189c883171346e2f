"""Jobs that write: the raw zone, the catalog tables, the views and the whole refresh."""
