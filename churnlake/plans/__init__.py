"""Job plans: the in-memory pipeline, stored table layout and scheduled refresh runs."""
