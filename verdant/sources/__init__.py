"""Reading and writing tables by catalog name or folder path, and the stored-model tables."""
