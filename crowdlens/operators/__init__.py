"""DataFrame-to-DataFrame operators: presence, portraits, flows, bitmaps."""
