"""Convert reply trees to formatted conversations using only built-in DataFrame functions."""
