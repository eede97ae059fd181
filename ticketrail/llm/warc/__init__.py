"""Web archives (WARC 1.1): writing pages, reading records, and assembling records into captures."""
