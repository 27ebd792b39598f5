-- uses: raw_records
SELECT doc, record_no, kind, xml_text FROM raw_records
