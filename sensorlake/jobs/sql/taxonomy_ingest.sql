SELECT * FROM tax
