"""The CSV dialect used for all reads and writes."""

# Use RFC 4180 quoting and preserve whitespace and microseconds, so that values round-trip exactly.
WRITE_OPTIONS = {
    "header": "true",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "dateFormat": "yyyy-MM-dd",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss[.SSSSSS]",
}

# With a null marker that never occurs, an empty field is read as null while a quoted empty string is preserved.
READ_OPTIONS = {**WRITE_OPTIONS, "nullValue": "\0"}
