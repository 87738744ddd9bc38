"""Reader and writer options for lossless round trips through each file format."""

from __future__ import annotations

import uuid

_TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"
_CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
}

_WRITE_OPTIONS = {
    "csv": {
        **_CSV_OPTIONS,
        "lineSep": "\n",
        "ignoreLeadingWhiteSpace": "false",
        "ignoreTrailingWhiteSpace": "false",
        "timestampFormat": _TIMESTAMP_FORMAT,
        "timeZone": "UTC",
    },
    "json": {
        "ignoreNullFields": "false",
        "timestampFormat": _TIMESTAMP_FORMAT,
        "timeZone": "UTC",
    },
}
_READ_OPTIONS = {
    "csv": {
        **_CSV_OPTIONS,
        "multiLine": "true",
        "enforceSchema": "false",
        "mode": "FAILFAST",
        # Unquoted empty fields are always null. A nullValue that never occurs preserves "" as an empty string.
        "nullValue": uuid.uuid4().hex,
    },
    "json": {"primitivesAsString": "true", "mode": "FAILFAST"},
}


def read_options(file_format: str) -> dict[str, str]:
    return dict(_READ_OPTIONS.get(file_format, {}))


def write_options(file_format: str) -> dict[str, str]:
    return dict(_WRITE_OPTIONS.get(file_format, {}))
