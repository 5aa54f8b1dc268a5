"""Reading and writing bar tables, landed vendor polls and report files."""
