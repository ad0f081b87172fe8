"""Readers: crawl files, platform id lists, the snapshot topic, the archive, feeds and stored
rankings. Readers take paths (and connector options) as arguments."""
