"""Job plan definitions: table relations, the routes that traverse them, and seeds."""
