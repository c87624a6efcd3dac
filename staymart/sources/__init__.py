"""File I/O for inputs, landed feeds, stored tables and exports."""
