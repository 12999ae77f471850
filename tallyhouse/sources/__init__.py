"""Data sources: landed feeds, response bodies, JSON page files and sheets."""
