"""Pipeline jobs. Each is a plain function of a warehouse and dates that any scheduler can call and safely rerun."""
