"""Jobs for object stores laid out as one directory per bucket."""
