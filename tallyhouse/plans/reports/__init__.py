"""Reports and alerts published to sheets, and their underlying metrics."""
