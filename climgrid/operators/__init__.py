"""DataFrame -> DataFrame operators. Each composes built-in DataFrame operations
so Catalyst can prune columns, push filters into the scan and combine
aggregates map-side before the shuffle."""
