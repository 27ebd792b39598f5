"""Column expressions. All run in the JVM except those in `xml_paths` and `text.normalise_nfc`."""
