SELECT doc, line_no, line FROM extract_lines
