"""Load captured pages into the history and recover interrupted loads."""
