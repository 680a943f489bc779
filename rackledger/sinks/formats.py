"""Reader and writer options for JSON and CSV."""

_TIME_OPTIONS = {
    "timeZone": "UTC",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
}
# Sparse JSON: null fields are omitted, while 0, false and empty strings are kept.
JSON_OPTIONS = {"ignoreNullFields": "true", **_TIME_OPTIONS}
# Every record repeats its field names, so uncompressed JSON is many times larger than the source table.
JSON_COMPRESSION = "gzip"
# RFC 4180 quoting, with leading and trailing whitespace preserved.
CSV_OPTIONS = {
    "header": "true",
    "encoding": "UTF-8",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    **_TIME_OPTIONS,
}
