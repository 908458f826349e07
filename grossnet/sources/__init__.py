"""Table schemas, reading, discovery, publishing and database import."""
