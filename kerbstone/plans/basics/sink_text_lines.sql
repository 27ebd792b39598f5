SELECT line FROM trip_lines
