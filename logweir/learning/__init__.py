"""Models trained on log data: levels, incidents, volumes and message templates."""
