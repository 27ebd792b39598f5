-- Every well-formed tag of the extracts, whatever its parent.
-- uses: xml_elements
SELECT doc, tags[1].k AS k, tags[1].v AS v FROM xml_elements WHERE source = 'tag'
