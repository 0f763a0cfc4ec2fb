"""What every layer needs from the running session: its file system and its scratch space."""
