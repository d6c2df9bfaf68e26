"""Reports on where, when and how money is laundered."""
