"""Jobs that chain sources, operators and sinks, and the named queries built on them."""
