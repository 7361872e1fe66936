"""Jobs and named results over a folder of landed input tables."""
