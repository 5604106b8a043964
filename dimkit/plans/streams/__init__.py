"""Plans that replay archived deliveries through the streaming jobs."""
