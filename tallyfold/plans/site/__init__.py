"""Jobs that build date lists, bitmaps, monthly arrays and downstream reports from web hits."""
