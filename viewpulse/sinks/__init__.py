"""Writers: messages to the snapshot topic, the members table, feeds and ranking documents.
Writers take destination paths (and connector options) as arguments."""
